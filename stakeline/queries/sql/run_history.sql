WITH starts AS (
    SELECT DISTINCT ON (run_id) *, min(event_id) OVER (PARTITION BY run_id) AS first_id
    FROM run_events WHERE event_kind = 'start' ORDER BY run_id, event_id DESC
), finishes AS (
    SELECT DISTINCT ON (run_id) *, CASE WHEN json_valid(status_json) THEN status_json END AS details
    FROM run_events WHERE event_kind = 'finish' ORDER BY run_id, event_id DESC
)
SELECT s.run_id, s.dt, s.run_mode, s.event_time AS started_at, f.event_time AS ended_at,
       if(f.event_id > s.event_id, f.run_status, 'RUNNING') AS run_status, f.failed_step, f.run_message, f.config_json,
       try_strptime(details ->> 'window_start', '%Y-%m-%d %H:%M:%S') AS window_start,
       try_strptime(details ->> 'window_end', '%Y-%m-%d %H:%M:%S') AS window_end,
       CASE WHEN json_type(details, 'task_variant_success') = 'ARRAY'
            THEN json_array_length(details, 'task_variant_success')::INTEGER END AS variants_ok,
       CASE WHEN json_type(details, 'task_variant_fail') = 'ARRAY'
            THEN json_array_length(details, 'task_variant_fail')::INTEGER END AS variants_failed
FROM starts s LEFT JOIN finishes f ON f.run_id = s.run_id AND f.event_id > s.first_id
