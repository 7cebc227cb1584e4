-- Every id to look up, by load date, lookup mode and treatment of masked phones.
WITH settings AS (
    SELECT lookup_mode, suffix, unnest([false, true]) AS include_masked
    FROM (VALUES ('daily', 'daily'), ('realtime', 'realtime'), ('all', '')) AS modes(lookup_mode, suffix)
), exported AS (
    SELECT u.dt, $id(user_id) AS bare_id, task_variant, trim(coalesce(phone, ''), ' ') IN ('', '-') AS absent,
           contains(phone, '*') AS masked
    FROM raw_user u JOIN manifest_files m
        ON m.source_name = 'user' AND m.dt = u.dt AND m.file_hash = u.file_hash AND m.filename = u.source_file
)
SELECT DISTINCT dt, lookup_mode, include_masked, $contact(bare_id) AS user_id
FROM exported JOIN settings
    ON starts_with(task_variant, 'user_reg_' || suffix) AND (absent OR masked)
    OR starts_with(task_variant, 'user_login_' || suffix) AND (absent OR masked AND include_masked)
WHERE user_id NOT IN ('', '-', 'None', 'null', 'NULL')
