WITH past AS (SELECT unnest(['2026-02-28', '2026-03-07', '2026-03-14', '2026-03-21'])::DATE AS as_of_date)
SELECT * FROM $query(user_overview, as_of_days=past)
