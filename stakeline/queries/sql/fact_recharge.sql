SELECT DISTINCT ON (order_id) *
FROM stage_recharge
WHERE order_id <> ''
ORDER BY order_id, coalesce(pay_time, created_time) DESC NULLS LAST, ingested_at DESC, row_id DESC
