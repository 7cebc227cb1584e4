SELECT DISTINCT ON (dt) dt, file_hash, filename, task_variant, row_count, count(*) OVER (PARTITION BY dt) AS candidates
FROM manifest_files
WHERE source_name = 'bonus'
ORDER BY dt, task_variant IS DISTINCT FROM 'bonus_daily', coalesce(created_at, inserted_at) DESC,
         coalesce(row_count, 0) DESC, file_hash DESC
