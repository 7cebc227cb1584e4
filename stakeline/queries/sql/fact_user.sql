SELECT DISTINCT ON (user_id) * REPLACE (max(last_login_time) OVER (PARTITION BY user_id) AS last_login_time)
FROM stage_user s
ORDER BY user_id, coalesce(s.last_login_time, s.register_time) DESC NULLS LAST, ingested_at DESC, row_id DESC
