WITH delivered AS (
    SELECT user_id, row_id FROM stage_user s
    WHERE EXISTS (FROM manifest_files m WHERE m.dt = s.dt AND m.file_hash = s.file_hash
                  AND source_name = 'user' AND task_variant = 'user_reg_backfill')
)
SELECT user_id,
       CASE WHEN user_id NOT IN (SELECT user_id FROM delivered) THEN 'untouched'
            WHEN user_id NOT IN (SELECT user_id FROM stage_user ANTI JOIN delivered USING (row_id)) THEN 'added'
            WHEN row_id IN (SELECT row_id FROM delivered) THEN 'replaced' ELSE 'kept' END AS outcome,
       row_id, register_time, last_login_time, vip_level, channel_raw, account_status_raw
FROM fact_user
