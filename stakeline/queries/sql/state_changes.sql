SELECT user_id, a.state_4 AS from_state, b.state_4 AS to_state
FROM state_history a JOIN state_history b USING (user_id)
WHERE a.as_of_date = '2026-03-21' AND b.as_of_date = '2026-03-28' AND from_state <> to_state
