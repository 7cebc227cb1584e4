SELECT * REPLACE (
           $id(withdraw_id) AS withdraw_id, $id(user_id) AS user_id,
           $id(withdraw_order_id) AS withdraw_order_id, $id(platform_order_id) AS platform_order_id,
           $amount(withdraw_amt_raw) AS withdraw_amt_raw, $amount(fee_amt_raw) AS fee_amt_raw,
           $amount(arrival_amt_raw) AS arrival_amt_raw,
           $free_text(reject_reason) AS reject_reason, $free_text(withdraw_info) AS withdraw_info,
           $time(apply_time) AS apply_time, $time(submit_time) AS submit_time, $time(finish_time) AS finish_time),
       CAST($time(finish_time) AS DATE) AS biz_date
FROM raw_withdraw
WHERE $id(user_id) <> ''
