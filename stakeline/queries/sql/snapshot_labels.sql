SELECT as_of_date, user_id, b_gap, r_gap, state_4, lifecycle_tag, sub_state, reason_code, funding_type,
       pay_friction_tag, profit_reason_tag, total_recharge_count, total_recharge_amount
FROM user_overview
WHERE register_time::DATE <= as_of_date
