WITH labels AS (
    FROM backfill_snapshots UNPIVOT INCLUDE NULLS (label_value FOR label_name IN (
        state_4, lifecycle_tag, sub_state, reason_code, funding_type, pay_friction_tag, profit_reason_tag))
)
SELECT as_of_date, label_name, label_value, count(*) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY as_of_date, label_name) AS user_share
FROM labels GROUP BY as_of_date, label_name, label_value
