SELECT time_bucket(INTERVAL 30 MINUTES, created_time) AS window_start, pay_channel, count(*) AS order_count,
       count(*) FILTER (status_raw = '充值成功') AS success_count, count(*) FILTER (status_raw = '支付中') AS pending_count,
       pending_count / order_count AS pending_rate, pending_rate >= 0.6 AS has_friction
FROM fact_recharge WHERE created_time IS NOT NULL
GROUP BY window_start, pay_channel
