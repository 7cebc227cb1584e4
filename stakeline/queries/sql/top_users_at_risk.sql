SELECT user_id, channel_raw,
       (row_number() OVER (PARTITION BY channel_raw ORDER BY total_recharge_amount DESC, user_id))::INTEGER AS value_rank,
       state_4, b_gap, r_gap, total_recharge_amount,
       user_id IN (SELECT user_id FROM contacts WHERE store_name = 'secure' AND mobile_number NOT IN ('', '-', '--')
                   AND NOT contains(mobile_number, '*')) AS has_phone
FROM dated_churn_states JOIN fact_user USING (user_id)
WHERE account_status_raw = '正常' AND state_4 IN ('变慢预警', '高危流失')
QUALIFY value_rank <= 20
