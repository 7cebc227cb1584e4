SELECT * FROM $query(user_state, shipped_thresholds=thresholds)
