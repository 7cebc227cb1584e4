SELECT user_id, reason_code, funding_type, pay_friction_tag FROM user_state
