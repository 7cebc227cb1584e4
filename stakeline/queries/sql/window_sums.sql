SELECT * EXCLUDE (as_of_date) FROM dated_window_sums
