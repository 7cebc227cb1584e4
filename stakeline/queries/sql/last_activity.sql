SELECT user_id, as_of_date,
       (SELECT max(biz_date) FROM fact_bet f WHERE f.user_id = u.user_id AND f.biz_date <= as_of_date) AS last_bet_day,
       (SELECT max(biz_date) FROM paid_orders f WHERE f.user_id = u.user_id AND f.biz_date <= as_of_date)
           AS last_recharge_day,
       (SELECT max(biz_date) FROM fact_recharge f WHERE f.user_id = u.user_id AND f.biz_date <= as_of_date)
           AS last_recharge_attempt_day,
       (SELECT max(biz_date) FROM fact_withdraw f
        WHERE f.user_id = u.user_id AND f.biz_date <= as_of_date AND status_raw = '三方付款成功') AS last_withdraw_day
FROM fact_user u JOIN as_of_days ON true
