WITH today AS (SELECT DATE '2026-03-29' AS as_of_date)
SELECT * FROM $query(user_state, as_of_days=today)
