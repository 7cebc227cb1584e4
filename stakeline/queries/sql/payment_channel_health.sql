WITH orders AS (
    SELECT *, status_raw IS NOT DISTINCT FROM '充值成功' AS paid,
           EXISTS (FROM paid_orders p WHERE p.user_id = o.user_id AND p.created_time > o.created_time
                   AND p.created_time <= o.created_time + INTERVAL 1800 SECONDS) AS followed
    FROM fact_recharge o WHERE biz_date IS NOT NULL
)
SELECT pay_channel, biz_date, count(*) AS order_count, count(*) FILTER (paid) AS success_count,
       count(*) FILTER (status_raw = '支付中') AS pending_count, pending_count / order_count AS pending_rate,
       count(*) FILTER (followed AND NOT paid) AS rescued_count,
       median(epoch(pay_time - created_time)) FILTER (paid) AS median_pay_seconds
FROM orders GROUP BY pay_channel, biz_date
