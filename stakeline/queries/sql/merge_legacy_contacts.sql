WITH book AS (SELECT * EXCLUDE (store_name) FROM contacts WHERE store_name = 'secure'),
     older AS (SELECT * EXCLUDE (store_name) FROM contacts WHERE store_name = 'legacy' AND trim(user_id, ' ') <> '')
SELECT user_id, o.mobile_number, if(o.nick_name <> '', o.nick_name, b.nick_name) AS nick_name, o.source_name,
       b.first_seen_at, TIMESTAMP '2026-03-30 02:00:00' AS updated_at, 'updated' AS outcome
FROM older o JOIN book b USING (user_id)
UNION ALL BY NAME
SELECT * REPLACE (coalesce(first_seen_at, '2026-03-30 02:00:00') AS first_seen_at,
                  coalesce(updated_at, '2026-03-30 02:00:00') AS updated_at), 'inserted' AS outcome
FROM older ANTI JOIN book USING (user_id)
UNION ALL BY NAME SELECT *, 'kept' AS outcome FROM book ANTI JOIN older USING (user_id)
