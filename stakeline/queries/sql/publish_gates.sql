WITH day_claims AS (FROM stage_bonus WHERE biz_date = '2026-03-28'),
     day_profile AS (FROM user_profile_daily WHERE biz_date = '2026-03-28'),
     flaws(check_name, observed) AS (
         SELECT 'null_keys', count(*) FROM user_overview WHERE user_id IS NULL OR state_4 IS NULL OR as_of_date IS NULL
         UNION ALL SELECT 'future_dates', count(*) FROM user_overview WHERE as_of_date > '2026-03-28'
         UNION ALL SELECT 'state_domain', count(*) FROM user_overview
             WHERE state_4 NOT IN ('未激活', '只充不玩', '只玩不充', '健康稳定', '已流失', '高危流失', '变慢预警')
         UNION ALL SELECT 'bonus_count', abs(count(*) - (SELECT coalesce(sum(bonus_cnt), 0) FROM day_profile))::DOUBLE
             FROM day_claims
         UNION ALL SELECT 'bonus_amount',
             abs(coalesce(sum($exact(bonus_amt_raw)), 0) - (SELECT coalesce(sum($exact(bonus_amt)), 0) FROM day_profile))
             FROM day_claims
     )
SELECT check_name, 'error' AS severity, observed::DOUBLE AS observed, observed <= 0.000001 AS passed FROM flaws
UNION ALL SELECT 'overview_rows', 'error', count(*), count(*) > 0 FROM user_overview
UNION ALL SELECT 'login_age', 'notice', DATE '2026-03-28' - max(last_login_time)::DATE AS age, coalesce(age <= 1, false)
    FROM fact_user
UNION ALL SELECT source_name || '_drift', 'notice', changed_orders, NOT notice FROM status_drift
    WHERE check_date = '2026-03-28'
