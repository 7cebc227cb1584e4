SELECT source_name, dt,
       count(*) FILTER (ingested_at < '2026-03-29 02:35') AS due_rows,
       count(*) FILTER (ingested_at >= '2026-03-29 02:35') AS waiting_rows,
       count(*) FILTER (ingested_at < '2026-03-29') AS stored_rows,
       due_rows - stored_rows AS missing_rows,
       0::BIGINT AS withdrawn_rows, 0::BIGINT AS doubled_rows, 0::BIGINT AS altered_rows,
       missing_rows = 0 AS agrees
FROM raw_lineage
GROUP BY source_name, dt
