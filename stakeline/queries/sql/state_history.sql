SELECT user_id, as_of_date, state_4 FROM $query(dated_churn_states, as_of_days=snapshot_days) WHERE registered
