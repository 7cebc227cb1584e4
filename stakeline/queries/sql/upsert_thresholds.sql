SELECT threshold_key,
       coalesce(s.threshold_value, t.threshold_value) AS threshold_value,
       CASE WHEN s.threshold_key IS NULL THEN t.updated_at ELSE TIMESTAMP '2026-03-30 02:00:00' END AS updated_at,
       CASE WHEN s.threshold_key IS NULL THEN 'kept' WHEN t.threshold_key IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM thresholds t FULL JOIN shipped_thresholds s USING (threshold_key)
