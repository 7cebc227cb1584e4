SELECT * FROM $query(snapshot_labels, as_of_days=snapshot_days)
