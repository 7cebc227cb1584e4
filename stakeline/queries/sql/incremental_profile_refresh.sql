SELECT * FROM user_profile_daily
