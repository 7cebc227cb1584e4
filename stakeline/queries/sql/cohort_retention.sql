WITH members AS (SELECT user_id, biz_date AS cohort_day FROM fact_user WHERE biz_date BETWEEN '2026-02-01' AND '2026-03-28'),
     cohorts AS (SELECT cohort_day, count(*) AS cohort_users FROM members GROUP BY ALL),
     ages AS (SELECT *, unnest(generate_series(0, DATE '2026-03-28' - cohort_day))::INTEGER AS age_days FROM cohorts),
     measured AS (
         SELECT *,
                (SELECT count(*) FROM members m JOIN active_days d USING (user_id)
                 WHERE m.cohort_day = a.cohort_day AND d.biz_date = a.cohort_day + a.age_days) AS active_users,
                (SELECT coalesce(sum($exact(pay_amt_raw)), 0)::DOUBLE FROM members m JOIN paid_orders p USING (user_id)
                 WHERE m.cohort_day = a.cohort_day AND p.biz_date BETWEEN a.cohort_day AND a.cohort_day + a.age_days)
                    / cohort_users AS recharge_per_user
         FROM ages a
     )
SELECT *, active_users / cohort_users AS retention_rate FROM measured
