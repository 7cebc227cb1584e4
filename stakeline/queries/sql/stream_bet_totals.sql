SELECT * FROM bet_daily WHERE biz_date IS NOT NULL
