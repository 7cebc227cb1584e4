SELECT s.*, user_name, phone, channel_raw, vip_level, distribution_level, account_status_raw, register_time,
       last_login_time, p.* EXCLUDE (user_id, biz_date), total_recharge_count, total_recharge_amount
FROM user_state s
JOIN fact_user USING (user_id)
LEFT JOIN dated_deposit_totals USING (user_id, as_of_date)
LEFT JOIN user_profile_daily p ON p.user_id = s.user_id AND p.biz_date = s.as_of_date
