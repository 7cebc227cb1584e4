SELECT user_id, biz_date FROM user_profile_daily
