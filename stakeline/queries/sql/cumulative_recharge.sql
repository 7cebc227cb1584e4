SELECT * EXCLUDE (as_of_date) FROM dated_deposit_totals
