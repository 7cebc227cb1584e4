WITH entries AS (FROM manifest_files WHERE source_name IN ('user', 'recharge', 'bet', 'withdraw', 'bonus'))
SELECT source_name, dt, file_hash, count(ingested_at) AS raw_rows, count(DISTINCT ingested_at) AS load_count,
       max(row_count) AS ledger_rows,
       CASE WHEN count(filename) = 0 THEN 'no_ledger_entry' WHEN load_count > 1 THEN 'loaded_twice'
            WHEN raw_rows = 0 AND ledger_rows > 0 THEN 'no_rows' WHEN ledger_rows <> raw_rows THEN 'count_differs'
            ELSE 'ok' END AS finding
FROM raw_lineage FULL JOIN entries USING (source_name, dt, file_hash)
GROUP BY source_name, dt, file_hash
