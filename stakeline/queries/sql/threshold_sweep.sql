WITH pairs AS (SELECT b::INTEGER AS lost_b, unnest(range(5, 41))::INTEGER AS lost_r FROM range(2, 31) AS choices(b)),
     users AS (
         SELECT b_gap, r_gap, NOT (has_bet OR has_paid) AS stayed_away
         FROM $query(dated_recency, as_of_days=held_out_day) JOIN later_activity USING (user_id)
         WHERE b_gap IS NOT NULL AND r_gap IS NOT NULL
     )
SELECT lost_b, lost_r, count(b_gap) AS flagged_users, count(*) FILTER (stayed_away) AS flagged_gone,
       flagged_gone / nullif(flagged_users, 0) AS precision_rate,
       flagged_gone / (SELECT nullif(count(*), 0) FROM users WHERE stayed_away) AS recall_rate
FROM pairs LEFT JOIN users ON b_gap >= lost_b AND r_gap >= lost_r
GROUP BY lost_b, lost_r
