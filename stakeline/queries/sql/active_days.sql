SELECT user_id, biz_date FROM fact_bet UNION SELECT user_id, biz_date FROM paid_orders
