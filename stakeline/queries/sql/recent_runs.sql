SELECT run_id, (row_number() OVER (ORDER BY started_at DESC, run_id))::INTEGER AS run_rank, dt, run_mode, started_at,
       run_status, failed_step,
       CASE WHEN run_status IS DISTINCT FROM 'RUNNING' THEN floor(epoch(ended_at - started_at))::BIGINT END AS duration_seconds
FROM run_history
QUALIFY run_rank <= 20
