WITH users_before AS (FROM raw_user WHERE ingested_at < '2026-03-29'),
     both_versions AS (
         SELECT * EXCLUDE (row_id, dt, source_file, file_hash, ingested_at, biz_date)
         FROM (FROM fact_user UNION ALL FROM $query(fact_user, raw_user=users_before))),
     cells AS (
         SELECT user_id, name, count(*) AS versions, count(DISTINCT coalesce('=' || content, '')) > 1 AS differs
         FROM (SELECT COLUMNS(*)::VARCHAR FROM both_versions)
         UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(* EXCLUDE (user_id))))
         GROUP BY user_id, name)
SELECT user_id, if(versions = 1, 'added', 'changed') AS change,
       string_agg(name, ',' ORDER BY name) FILTER (differs) AS changed_columns
FROM cells
WHERE versions = 1 OR differs
GROUP BY user_id, versions
