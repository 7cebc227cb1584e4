SELECT a.state_4 AS from_state, b.state_4 AS to_state, count(*) AS move_count, count(DISTINCT a.user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.state_4) AS move_share
FROM state_history a JOIN state_history b ON b.user_id = a.user_id AND b.as_of_date = a.as_of_date + 1
GROUP BY a.state_4, b.state_4
