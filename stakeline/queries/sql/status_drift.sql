WITH versions AS (
    SELECT 'recharge' AS source_name, order_id AS id, biz_date, status_raw FROM stage_recharge WHERE order_id <> ''
    UNION ALL SELECT 'withdraw', withdraw_id, biz_date, status_raw FROM stage_withdraw WHERE withdraw_id <> ''
), checks AS (
    SELECT source_name, unnest(generate_series(DATE '2026-02-01', DATE '2026-03-28', INTERVAL 1 DAY))::DATE AS check_date
    FROM (VALUES ('recharge'), ('withdraw')) AS sources(source_name)
), orders AS (
    SELECT c.source_name, check_date, id, count(DISTINCT status_raw) AS statuses
    FROM checks c LEFT JOIN versions v ON v.source_name = c.source_name AND biz_date BETWEEN check_date - 2 AND check_date
    GROUP BY ALL
)
SELECT source_name, check_date, count(id) AS order_count, count(*) FILTER (statuses > 1) AS changed_orders,
       order_count >= 100 AND changed_orders = 0 AS notice
FROM orders GROUP BY source_name, check_date
