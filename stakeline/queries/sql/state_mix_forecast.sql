WITH RECURSIVE states AS (
    SELECT unnest(['未激活', '只充不玩', '只玩不充', '健康稳定', '已流失', '高危流失', '变慢预警']) AS state_4
), shares AS (
    SELECT a.state_4 AS from_state, b.state_4 AS to_state,
           if(a.state_4 IN (SELECT from_state FROM state_transition_matrix), coalesce(move_share, 0),
              (a.state_4 = b.state_4)::DOUBLE) AS share
    FROM states a JOIN states b ON true
    LEFT JOIN state_transition_matrix m ON m.from_state = a.state_4 AND m.to_state = b.state_4
), mixes AS (
    SELECT 0 AS days_ahead, state_4, (count(*) FILTER (as_of_date = '2026-03-28'))::DOUBLE AS expected_users
    FROM states LEFT JOIN state_history USING (state_4) GROUP BY state_4
    UNION ALL
    SELECT days_ahead + 1, to_state, sum(expected_users * share)
    FROM mixes JOIN shares ON from_state = state_4 WHERE days_ahead < 28 GROUP BY days_ahead, to_state
)
SELECT * FROM mixes
