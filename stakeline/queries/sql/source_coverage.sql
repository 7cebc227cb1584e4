WITH days AS (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM manifest_files),
     expected AS (SELECT dt, unnest(['user', 'recharge', 'bet', 'withdraw', 'bonus']) AS source_name FROM days),
     delivered AS (
         SELECT dt, source_name, count(file_hash) AS file_count, min(window_start) AS window_start,
                max(window_end) AS window_end
         FROM expected LEFT JOIN manifest_files USING (dt, source_name) GROUP BY ALL
     )
SELECT *, min(window_start) OVER (PARTITION BY dt) AS day_window_start,
       max(window_end) OVER (PARTITION BY dt) AS day_window_end,
       CASE WHEN file_count > 0 THEN 'ok' WHEN source_name = 'bonus' THEN 'notice' ELSE 'error' END AS verdict
FROM delivered
