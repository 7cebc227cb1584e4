WITH journeys AS (
    SELECT user_id, channel_raw, register_time,
           (SELECT list(p.created_time ORDER BY p.created_time) FROM paid_orders p
            WHERE p.user_id = u.user_id AND p.created_time >= u.register_time) AS deposits,
           (SELECT max(finish_time) FROM fact_withdraw w WHERE w.user_id = u.user_id AND status_raw = '三方付款成功')
               AS last_cash_out
    FROM fact_user u WHERE register_time >= '2026-02-01'
)
SELECT channel_raw, count(*) AS registered_users, count(deposits[1]) AS first_deposit_users,
       count(deposits[2]) AS repeat_deposit_users, count(*) FILTER (last_cash_out >= deposits[2]) AS withdrawing_users,
       median(epoch(deposits[1] - register_time)) AS median_seconds_to_deposit
FROM journeys GROUP BY ALL
