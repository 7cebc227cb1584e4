SELECT * REPLACE (
           $id(user_id) AS user_id, $order_id(order_id) AS order_id, $order_id(third_order_id) AS third_order_id,
           $amount(user_lifetime_recharge) AS user_lifetime_recharge,
           $amount(user_lifetime_withdraw) AS user_lifetime_withdraw,
           $amount(gain_amt_raw) AS gain_amt_raw, $amount(pay_amt_raw) AS pay_amt_raw,
           $amount(gift_amt_raw) AS gift_amt_raw,
           $time(created_time) AS created_time, $time(pay_time) AS pay_time, $time(register_time) AS register_time),
       CAST($time(created_time) AS DATE) AS biz_date
FROM raw_recharge
WHERE $id(user_id) <> ''
