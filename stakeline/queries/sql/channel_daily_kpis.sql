WITH channels AS (SELECT record_id AS user_id, std_channel FROM standardise_codes WHERE source_name = 'user'),
     first_payments AS (SELECT user_id, min(biz_date) AS first_paid FROM paid_orders GROUP BY ALL),
     events AS (FROM user_profile_daily UNION ALL BY NAME SELECT user_id, biz_date, true AS registers FROM fact_user)
SELECT std_channel, biz_date, count(registers) AS new_users, count(*) FILTER (bet_cnt > 0) AS betting_users,
       count(*) FILTER (recharge_cnt_success > 0) AS paying_users,
       count(*) FILTER (recharge_cnt_success > 0 AND biz_date = first_paid) AS first_payers,
       sum($exact(recharge_amt_success))::DOUBLE AS recharge_amount,
       sum($exact(withdraw_amt_success))::DOUBLE AS withdraw_amount,
       sum($exact(bet_amt))::DOUBLE AS bet_amount, sum($exact(bonus_amt))::DOUBLE AS bonus_amount,
       sum(-$exact(profit))::DOUBLE AS house_win
FROM events LEFT JOIN channels USING (user_id) LEFT JOIN first_payments USING (user_id)
WHERE biz_date IS NOT NULL
GROUP BY ALL
