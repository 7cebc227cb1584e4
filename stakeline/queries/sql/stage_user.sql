SELECT * REPLACE (
           $id(user_id) AS user_id, $id(parent_user_id) AS parent_user_id,
           $level(vip_level) AS vip_level, $level(distribution_level) AS distribution_level,
           $time(register_time) AS register_time, $time(last_login_time) AS last_login_time,
           $time(first_recharge_time) AS first_recharge_time,
           $amount(turnover_amt_raw) AS turnover_amt_raw,
           $amount(lifetime_recharge_amt_raw) AS lifetime_recharge_amt_raw,
           $amount(lifetime_withdraw_amt_raw) AS lifetime_withdraw_amt_raw,
           $amount(cash_balance_raw) AS cash_balance_raw, $amount(jcoin_balance_raw) AS jcoin_balance_raw),
       CAST($time(register_time) AS DATE) AS biz_date
FROM raw_user
WHERE $id(user_id) <> ''
