WITH islands AS (
    SELECT *, as_of_date - (row_number() OVER (PARTITION BY user_id, state_4 ORDER BY as_of_date))::INTEGER AS island
    FROM state_history
)
SELECT user_id, min(as_of_date) AS first_day, max(as_of_date) AS last_day, state_4, count(*) AS day_count,
       lead(state_4) OVER (PARTITION BY user_id ORDER BY min(as_of_date)) AS next_state
FROM islands GROUP BY user_id, state_4, island
