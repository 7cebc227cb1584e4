SELECT user_id, row_number() OVER (ORDER BY user_id) AS id_rank, (id_rank - 1) // 9999 AS batch_no,
       user_id IN (SELECT user_id FROM directory_answers) AS is_found
FROM (SELECT DISTINCT user_id FROM phone_requests WHERE lookup_mode = 'all' AND include_masked)
