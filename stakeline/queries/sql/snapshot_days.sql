-- The dates of the snapshot history.
SELECT unnest(generate_series(DATE '2026-02-02', DATE '2026-03-28', INTERVAL 1 DAY))::DATE AS as_of_date
