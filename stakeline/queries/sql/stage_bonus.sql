SELECT * REPLACE (
           $id(user_id) AS user_id, $amount(bonus_amt_raw) AS bonus_amt_raw, $time(claim_time) AS claim_time,
           $time(register_time) AS register_time, $time(first_recharge_time) AS first_recharge_time),
       CAST($time(claim_time) AS DATE) AS biz_date
FROM raw_bonus SEMI JOIN authoritative_bonus_files USING (dt, file_hash)
WHERE $id(user_id) <> ''
