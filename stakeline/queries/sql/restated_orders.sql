WITH recharges_before AS (FROM raw_recharge WHERE ingested_at < '2026-03-29'),
     withdrawals_before AS (FROM raw_withdraw WHERE ingested_at < '2026-03-29'),
     orders_before AS (FROM $query(current_orders, raw_recharge=recharges_before, raw_withdraw=withdrawals_before))
SELECT a.*, if(b.user_id IS NULL, 'added', 'changed') AS change, b.user_id AS user_id_before,
       b.biz_date AS biz_date_before, b.status_raw AS status_raw_before, b.amount AS amount_before
FROM (FROM current_orders EXCEPT FROM orders_before) a
LEFT JOIN orders_before b USING (source_name, order_id)
