SELECT user_id, max(last_login_time) AS last_login_time FROM stage_user GROUP BY ALL
