WITH book AS (SELECT * EXCLUDE (store_name) FROM contacts WHERE store_name = 'secure'),
     answers AS (FROM directory_answers SEMI JOIN nightly_phone_requests USING (user_id))
SELECT user_id, a.mobile_number, if(a.nick_name = '', b.nick_name, a.nick_name) AS nick_name,
       'api:queryUsersWithFile' AS source_name,
       if(b.user_id IS NULL, TIMESTAMP '2026-03-30 02:00:00', b.first_seen_at) AS first_seen_at,
       TIMESTAMP '2026-03-30 02:00:00' AS updated_at, if(b.user_id IS NULL, 'inserted', 'updated') AS outcome
FROM answers a LEFT JOIN book b USING (user_id)
UNION ALL BY NAME SELECT *, 'kept' AS outcome FROM book ANTI JOIN answers USING (user_id)
