SELECT user_id, b_gap, r_gap, reg_gap, total_recharge_count, total_recharge_amount, avg_recharge_per_day
FROM dated_recency
