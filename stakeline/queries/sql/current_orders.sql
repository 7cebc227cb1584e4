SELECT 'recharge' AS source_name, order_id, user_id, biz_date, status_raw, pay_amt_raw AS amount FROM fact_recharge
UNION ALL SELECT 'withdraw', withdraw_id, user_id, biz_date, status_raw, withdraw_amt_raw FROM fact_withdraw
