WITH lags AS (
    SELECT 'recharge' AS source_name, f.status_raw, min(s.ingested_at)::DATE - f.created_time::DATE AS lag_days
    FROM fact_recharge f JOIN stage_recharge s ON s.order_id = f.order_id AND s.status_raw IS NOT DISTINCT FROM f.status_raw
    GROUP BY f.order_id, f.status_raw, f.created_time
    UNION ALL
    SELECT 'withdraw', f.status_raw, min(s.ingested_at)::DATE - f.apply_time::DATE
    FROM fact_withdraw f JOIN stage_withdraw s
        ON s.withdraw_id = f.withdraw_id AND s.status_raw IS NOT DISTINCT FROM f.status_raw
    GROUP BY f.withdraw_id, f.status_raw, f.apply_time
), placed AS (
    SELECT *, cume_dist() OVER (PARTITION BY source_name, status_raw ORDER BY lag_days) AS cumulative_share
    FROM lags WHERE lag_days IS NOT NULL
)
SELECT *, count(*) AS order_count FROM placed GROUP BY ALL
