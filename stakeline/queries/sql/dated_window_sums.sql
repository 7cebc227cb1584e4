WITH aged AS (
    SELECT *, CASE WHEN biz_date <= as_of_date THEN as_of_date - biz_date END AS age
    FROM user_profile_daily JOIN as_of_days ON true JOIN label_parameters ON true
)
SELECT user_id, as_of_date,
       sum(if(age < span['bet_drop_short'], $exact(bet_amt), 0))::DOUBLE AS bet_amt_s,
       sum(if(age < span['bet_drop_long'], $exact(bet_amt), 0))::DOUBLE AS bet_amt_l,
       sum(if(age < span['bet_drop_short'], bet_cnt, 0))::BIGINT AS bet_cnt_s,
       sum(if(age < span['bet_drop_long'], bet_cnt, 0))::BIGINT AS bet_cnt_l,
       sum(if(age < span['bet_drop_short'], $exact(recharge_amt_success), 0))::DOUBLE AS rech_amt_s,
       sum(if(age < span['bet_drop_long'], $exact(recharge_amt_success), 0))::DOUBLE AS rech_amt_l,
       sum(if(age < span['bet_drop_short'], recharge_cnt_success, 0))::BIGINT AS rech_cnt_s,
       sum(if(age < span['bet_drop_long'], recharge_cnt_success, 0))::BIGINT AS rech_cnt_l,
       sum(if(age < span['wd_short'], $exact(withdraw_amt_success), 0))::DOUBLE AS wd_amt_s,
       sum(if(age < span['wd_long'], $exact(withdraw_amt_success), 0))::DOUBLE AS wd_amt_l,
       sum(if(age < span['wd_short'], $exact(recharge_amt_success), 0))::DOUBLE AS wd_rech_amt_s,
       sum(if(age < span['wd_long'], $exact(recharge_amt_success), 0))::DOUBLE AS wd_rech_amt_l,
       sum(if(age < span['p_short'], $exact(profit), 0))::DOUBLE AS profit_s,
       sum(if(age < span['p_long'], $exact(profit), 0))::DOUBLE AS profit_l,
       sum(if(age < span['pay_friction_short'], recharge_cnt_fail, 0))::BIGINT AS pay_fail_cnt_s,
       sum(if(age < span['pay_friction_long'], recharge_cnt_fail, 0))::BIGINT AS pay_fail_cnt_l,
       sum(if(age < span['pay_friction_short'], recharge_cnt_total, 0))::BIGINT AS pay_total_cnt_s,
       sum(if(age < span['pay_friction_long'], recharge_cnt_total, 0))::BIGINT AS pay_total_cnt_l,
       sum(if(age < span['bet_drop_long'], $exact(bonus_amt), 0))::DOUBLE AS bonus_amt_l
FROM aged GROUP BY ALL
