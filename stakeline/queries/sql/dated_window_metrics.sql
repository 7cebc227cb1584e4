SELECT user_id, as_of_date,
       bet_amt_s / nullif(span['bet_drop_short'], 0) / nullif(bet_amt_l / nullif(span['bet_drop_long'], 0), 0) AS bet_drop,
       rech_amt_s / nullif(span['bet_drop_short'], 0) / nullif(rech_amt_l / nullif(span['bet_drop_long'], 0), 0)
           AS rech_drop,
       wd_amt_s / nullif(wd_rech_amt_s, 0) AS wd_rate_short, wd_amt_l / nullif(wd_rech_amt_l, 0) AS wd_rate_long,
       bonus_amt_l / nullif(rech_amt_l, 0) AS bonus_rate_rech, bonus_amt_l / nullif(bet_amt_l, 0) AS bonus_rate_bet,
       profit_s AS p_short, profit_l AS p_long,
       pay_fail_cnt_s / nullif(pay_total_cnt_s, 0) AS pay_fail_rate_short,
       pay_fail_cnt_l / nullif(pay_total_cnt_l, 0) AS pay_fail_rate_long,
       COLUMNS('^(bet_cnt|rech_cnt|wd_amt|wd_rech_amt|bonus_amt)_[sl]$')
FROM dated_window_sums JOIN label_parameters ON true
