SELECT user_id, biz_date, coalesce(max(COLUMNS(* EXCLUDE (user_id, biz_date))) FILTER (biz_date IS NOT NULL), 0) AS "\0"
FROM (
    FROM recharge_daily UNION ALL BY NAME FROM withdraw_daily UNION ALL BY NAME FROM bet_daily
    UNION ALL BY NAME FROM bonus_daily
)
GROUP BY user_id, biz_date
