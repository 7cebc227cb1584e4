WITH labels AS (
    FROM $query(snapshot_labels, as_of_days=held_out_day) UNPIVOT INCLUDE NULLS (label_value FOR label_name IN (
        state_4, lifecycle_tag, sub_state, reason_code, funding_type, pay_friction_tag, profit_reason_tag))
)
SELECT label_name, label_value, count(*) AS user_count, count(*) FILTER (has_bet) AS betting_users,
       count(*) FILTER (has_paid) AS paying_users, sum(paid)::DOUBLE AS recharge_amount,
       avg((has_bet OR has_paid)::INTEGER) AS return_rate
FROM labels JOIN later_activity USING (user_id) GROUP BY ALL
