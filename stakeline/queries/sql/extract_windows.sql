WITH whole_days(run_mode, task_variant, feed, days) AS (VALUES
    ('daily', 'user_reg_daily', 'user_reg', 1), ('daily', 'user_login_daily', 'user_login', 1),
    ('daily', 'bet_daily', 'bet', 1), ('daily', 'bonus_daily', 'bonus', 1),
    ('daily', 'recharge_window_3d', 'recharge', 3), ('daily', 'withdraw_window_3d', 'withdraw', 3),
    ('daily', 'recharge_full_weekly', 'recharge', 30), ('daily', 'withdraw_full_weekly', 'withdraw', 30),
    ('daily', 'user_full_weekly', 'user_reg', 3650),
    ('replay', 'user_reg_daily', 'user_reg', 1), ('replay', 'recharge_daily', 'recharge', 1),
    ('replay', 'withdraw_daily', 'withdraw', 1), ('replay', 'bet_daily', 'bet', 1), ('replay', 'bonus_daily', 'bonus', 1),
    ('backfill', 'user_reg_backfill', 'user_reg', 49)
), windows AS (
    SELECT run_mode, task_variant, feed, (DATE '2026-03-23' - days)::TIMESTAMP AS window_start,
           TIMESTAMP '2026-03-22 23:59:59' AS window_end
    FROM whole_days
    UNION SELECT 'realtime', feed || '_realtime', feed, '2026-03-22 20:30:00'::TIMESTAMP, '2026-03-22 21:00:00'::TIMESTAMP
    FROM whole_days
), records AS (
    SELECT 'user_reg' AS feed, row_id, user_id, register_time AS moment FROM fact_user
    UNION ALL SELECT 'user_login', row_id, user_id, last_login_time FROM fact_user
    UNION ALL SELECT 'recharge', row_id, user_id, created_time FROM fact_recharge
    UNION ALL SELECT 'withdraw', row_id, user_id, apply_time FROM fact_withdraw
    UNION ALL SELECT 'bonus', row_id, user_id, claim_time FROM stage_bonus
    UNION ALL SELECT 'bet', row_id, user_id, biz_date FROM fact_bet
)
SELECT run_mode, task_variant, row_id, user_id, window_start, window_end
FROM windows JOIN records USING (feed)
WHERE moment BETWEEN if(feed = 'bet', date_trunc('day', window_start), window_start) AND window_end
