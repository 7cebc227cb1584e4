WITH cells AS (
    SELECT user_id, 'recharge' AS source_name, ingested_at, row_id, lifetime_recharge_amt_raw AS cell FROM raw_user
    UNION ALL SELECT user_id, 'withdraw', ingested_at, row_id, lifetime_withdraw_amt_raw FROM raw_user
), parsed AS (
    SELECT * REPLACE ($id(user_id) AS user_id), $amount(cell) AS amount FROM cells WHERE cell IS NOT NULL
), readings AS (
    SELECT user_id, source_name, ingested_at, arg_max($exact(amount), row_id) AS total
    FROM parsed WHERE user_id <> '' AND amount IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT user_id, source_name, lag(ingested_at) OVER own AS span_start, ingested_at AS span_end,
           total - lag(total) OVER own AS moved
    FROM readings WINDOW own AS (PARTITION BY user_id, source_name ORDER BY ingested_at)
), paid AS (
    SELECT user_id, 'recharge' AS source_name, pay_time AS moment, pay_amt_raw AS amount
    FROM fact_recharge WHERE status_raw = '充值成功'
    UNION ALL SELECT user_id, 'withdraw', finish_time, withdraw_amt_raw FROM fact_withdraw WHERE status_raw = '三方付款成功'
)
SELECT s.user_id, s.source_name, span_start, span_end, moved::DOUBLE AS platform_amount,
       sum($exact(amount))::DOUBLE AS fact_amount, count(moment) AS order_count
FROM spans s LEFT JOIN paid p
    ON p.user_id = s.user_id AND p.source_name = s.source_name AND moment > span_start AND moment <= span_end
GROUP BY s.user_id, s.source_name, span_start, span_end, moved
HAVING abs(moved - sum($exact(amount))) > 0.000001
