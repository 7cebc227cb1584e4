SELECT user_id, biz_date, measure, value::DOUBLE AS value
FROM user_profile_daily UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (user_id, biz_date))))
WHERE value <> 0
