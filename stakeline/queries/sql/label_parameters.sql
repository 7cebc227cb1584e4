-- One row with a map of thresholds and a map of window lengths, fallbacks filled in.
WITH fallbacks(threshold_key, fallback) AS (VALUES
    ('stable_b_gap_threshold', 2), ('stable_r_gap_threshold', 5),
    ('lost_b_gap_threshold', 5), ('lost_r_gap_threshold', 10),
    ('bet_drop_short_days', 7), ('bet_drop_long_days', 30), ('bet_drop_threshold', 0.6), ('rech_drop_threshold', 0.6),
    ('wd_short_days', 7), ('wd_long_days', 30), ('wd_rate_long_threshold', 0.8),
    ('p_short_days', 7), ('p_long_days', 30),
    ('pay_friction_fail_rate_threshold', 0.5), ('pay_friction_short_days', 1), ('pay_friction_long_days', 3)
)
SELECT map(list(replace(threshold_key, '_threshold', '')), list(coalesce(threshold_value, fallback))) AS limits,
       map(list(replace(threshold_key, '_days', '')), list(round_even(coalesce(threshold_value, fallback), 0))) AS span
FROM fallbacks LEFT JOIN shipped_thresholds USING (threshold_key)
