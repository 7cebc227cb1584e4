SELECT a.*, register_time::DATE <= as_of_date AS registered,
       as_of_date - last_bet_day AS b_gap, as_of_date - last_recharge_day AS r_gap,
       as_of_date - register_time::DATE AS reg_gap,
       coalesce(t.total_recharge_count, 0) AS total_recharge_count,
       coalesce(t.total_recharge_amount, 0) AS total_recharge_amount,
       coalesce(t.total_recharge_amount, 0) / if(reg_gap > 0, reg_gap + 1, 1) AS avg_recharge_per_day
FROM last_activity a JOIN fact_user USING (user_id) LEFT JOIN dated_deposit_totals t USING (user_id, as_of_date)
