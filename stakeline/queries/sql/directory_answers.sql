WITH entries AS (
    SELECT entry_id, $contact(user_id) AS user_id, $contact(mobile_number) AS mobile_number, $strip(nick_name) AS nick_name
    FROM phone_directory
)
SELECT DISTINCT ON (user_id) * FROM entries
WHERE mobile_number NOT IN ('', '-', '--') AND NOT contains(mobile_number, '*')
ORDER BY user_id, entry_id DESC
