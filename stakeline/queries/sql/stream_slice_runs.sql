WITH slices AS (
    SELECT *, split_part(task_variant, '__', 1) AS kind, time_bucket(INTERVAL 30 MINUTES, inserted_at) AS run_time
    FROM manifest_files
    LEFT JOIN (SELECT source_name, dt, file_hash, count(*) AS size FROM raw_lineage GROUP BY ALL)
        USING (source_name, dt, file_hash)
    WHERE regexp_full_match(kind, '(user_reg|user_login|recharge|withdraw|bet|bonus)_realtime')
), half_hours AS (
    SELECT range AS run_time FROM range(TIMESTAMP '2026-03-24 00:30', TIMESTAMP '2026-03-29 03:30', INTERVAL 30 MINUTES)
)
SELECT run_time, IF(count(DISTINCT kind) FILTER (kind <> 'bonus_realtime') = 5, 'SUCCESS', 'FAILED') AS run_status,
       min(window_start) AS window_start, max(window_end) AS window_end,
       count(kind)::INTEGER AS variants_ok, (6 - count(DISTINCT kind))::INTEGER AS variants_failed,
       concat_ws(',', IF(bool_or(source_name = 'bet'), NULL, 'bet'), IF(bool_or(source_name = 'bonus'), NULL, 'bonus'),
                 IF(bool_or(source_name = 'recharge'), NULL, 'recharge'),
                 IF(bool_or(source_name = 'user'), NULL, 'user'),
                 IF(bool_or(source_name = 'withdraw'), NULL, 'withdraw')) AS missing_sources,
       IF(run_status = 'SUCCESS', coalesce(sum(size), 0), 0)::BIGINT AS rows_loaded
FROM half_hours LEFT JOIN slices USING (run_time)
GROUP BY run_time
