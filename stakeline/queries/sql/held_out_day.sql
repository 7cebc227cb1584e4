SELECT DATE '2026-03-14' AS as_of_date
