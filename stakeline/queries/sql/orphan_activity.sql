SELECT user_id, count(biz_date) AS active_days, min(biz_date) AS first_day, max(biz_date) AS last_day,
       sum($exact(recharge_amt_success))::DOUBLE AS recharge_amt_success,
       sum($exact(withdraw_amt_success))::DOUBLE AS withdraw_amt_success,
       sum($exact(bet_amt))::DOUBLE AS bet_amt, sum($exact(bonus_amt))::DOUBLE AS bonus_amt
FROM user_profile_daily ANTI JOIN fact_user USING (user_id)
GROUP BY user_id
