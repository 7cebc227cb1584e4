SELECT user_id, lifecycle_tag FROM dated_churn_states
