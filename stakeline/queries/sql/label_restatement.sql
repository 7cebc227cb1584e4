WITH dates AS (SELECT unnest(['2026-03-07', '2026-03-14', '2026-03-21'])::DATE AS as_of_date),
     -- Tagging ids with the date lets one pass choose versions separately among the rows known at each date.
     known_users AS (
         SELECT r.* REPLACE (as_of_date || nullif($id(user_id), '') AS user_id)
         FROM raw_user r JOIN dates ON ingested_at < as_of_date + INTERVAL 26 HOURS),
     known_bets AS (
         SELECT r.* REPLACE (as_of_date || nullif($id(user_id), '') AS user_id)
         FROM raw_bet r JOIN dates ON ingested_at < as_of_date + INTERVAL 26 HOURS),
     known_orders AS (
         SELECT r.* REPLACE (as_of_date || nullif($id(user_id), '') AS user_id,
                             as_of_date || nullif($order_id(order_id), '') || '.' AS order_id)
         FROM raw_recharge r JOIN dates ON ingested_at < as_of_date + INTERVAL 26 HOURS)
SELECT n.as_of_date, t.state_4 AS state_then, n.state_4 AS state_now, count(*) AS user_count
FROM $query(dated_churn_states, as_of_days=dates) n
LEFT JOIN $query(dated_churn_states, as_of_days=dates, raw_user=known_users, raw_bet=known_bets, raw_recharge=known_orders) t
    ON t.as_of_date = n.as_of_date AND t.user_id = n.as_of_date || n.user_id
GROUP BY ALL
