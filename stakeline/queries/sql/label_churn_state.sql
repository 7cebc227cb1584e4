SELECT user_id, b_gap, r_gap, state_4, sub_state FROM dated_churn_states
