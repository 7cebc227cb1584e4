WITH users_before AS (FROM raw_user WHERE dt NOT BETWEEN '2026-02-22' AND '2026-03-28' OR ingested_at < '2026-03-29 02:10'),
     recharges_before AS (
         FROM raw_recharge WHERE dt NOT BETWEEN '2026-02-22' AND '2026-03-28' OR ingested_at < '2026-03-29 02:10'),
     withdrawals_before AS (
         FROM raw_withdraw WHERE dt NOT BETWEEN '2026-02-22' AND '2026-03-28' OR ingested_at < '2026-03-29 02:10')
SELECT user_id, a.state_4, a.lifecycle_tag, a.total_recharge_amount, a.wd_rate_long,
       b.state_4 AS state_4_before, b.lifecycle_tag AS lifecycle_tag_before,
       b.total_recharge_amount AS total_recharge_amount_before, b.wd_rate_long AS wd_rate_long_before,
       a.state_4 IS DISTINCT FROM b.state_4 OR a.lifecycle_tag IS DISTINCT FROM b.lifecycle_tag AS relabelled
FROM user_overview a
LEFT JOIN $query(user_overview, raw_user=users_before, raw_recharge=recharges_before, raw_withdraw=withdrawals_before) b
    USING (user_id)
