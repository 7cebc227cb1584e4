WITH main_loads AS (
    SELECT DISTINCT ON (source_name, dt, file_hash) *
    FROM (SELECT source_name, dt, file_hash, ingested_at, count(*) AS size FROM raw_lineage GROUP BY ALL)
    ORDER BY size DESC, ingested_at DESC
), files AS (
    SELECT source_name, dt, file_hash, finding, ingested_at, coalesce(size, 0) AS rows_kept,
           raw_rows - rows_kept AS rows_quarantined
    FROM lineage_audit LEFT JOIN main_loads USING (source_name, dt, file_hash)
), chosen AS (
    SELECT DISTINCT ON (dt) dt, file_hash, ingested_at
    FROM files LEFT JOIN manifest_files USING (source_name, dt, file_hash)
    WHERE source_name = 'bonus' AND finding <> 'no_rows'
    ORDER BY dt, task_variant IS DISTINCT FROM 'bonus_daily', coalesce(created_at, inserted_at, ingested_at) DESC,
             rows_kept DESC, file_hash DESC
), claims AS (
    SELECT 'bonus' AS source_name, dt, file_hash, false AS repaired FROM stage_bonus
    UNION ALL
    SELECT 'bonus', dt, file_hash, true FROM raw_bonus SEMI JOIN chosen USING (dt, file_hash, ingested_at)
    WHERE $id(user_id) <> ''
)
SELECT source_name, dt, file_hash, finding, rows_kept, rows_quarantined,
       IF(finding = 'no_rows', NULL, rows_kept) AS ledger_rows,
       count(*) FILTER (NOT repaired) AS claims_before, count(*) FILTER (repaired) AS claims_after
FROM files LEFT JOIN claims USING (source_name, dt, file_hash)
GROUP BY ALL
