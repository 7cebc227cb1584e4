WITH pending AS (
    SELECT unnest(generate_series(max(dt) + 1, DATE '2026-03-28', INTERVAL 1 DAY))::DATE AS as_of_date
    FROM run_history WHERE run_status = 'SUCCESS'
)
SELECT * FROM $query(snapshot_labels, as_of_days=pending)
