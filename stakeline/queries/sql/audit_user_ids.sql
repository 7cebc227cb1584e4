WITH ids AS (
    SELECT user_id, count(*) AS versions, NOT regexp_full_match(user_id, '[0-9]+') AS non_numeric,
           CASE WHEN regexp_full_match(user_id, ' *[-+]?[0-9]+ *') THEN TRY_CAST(user_id AS BIGINT) END AS numeric_id
    FROM stage_user GROUP BY user_id
)
SELECT *, (SELECT count(*) FROM ids o WHERE o.numeric_id = i.numeric_id AND o.user_id <> i.user_id) AS numeric_twins
FROM ids i
