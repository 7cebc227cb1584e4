-- The dates that features and labels are computed for.
SELECT DATE '2026-03-28' AS as_of_date
