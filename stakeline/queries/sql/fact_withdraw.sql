SELECT DISTINCT ON (withdraw_id) *
FROM stage_withdraw
WHERE withdraw_id <> ''
ORDER BY withdraw_id, coalesce(finish_time, submit_time, apply_time) DESC NULLS LAST, ingested_at DESC, row_id DESC
