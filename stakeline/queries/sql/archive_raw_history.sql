WITH loaded AS (
    SELECT 'user' AS source_name, row_id, dt FROM raw_user
    UNION ALL SELECT 'recharge', row_id, dt FROM raw_recharge
    UNION ALL SELECT 'bet', row_id, dt FROM raw_bet
    UNION ALL SELECT 'withdraw', row_id, dt FROM raw_withdraw
    UNION ALL SELECT 'bonus', row_id, dt FROM raw_bonus
), needed AS (
    SELECT 'user' AS source_name, row_id FROM fact_user
    UNION (SELECT DISTINCT ON (user_id) 'user', row_id FROM stage_user WHERE last_login_time IS NOT NULL
           ORDER BY user_id, last_login_time DESC, ingested_at DESC, row_id DESC)
    UNION SELECT 'recharge', row_id FROM fact_recharge
    UNION SELECT 'bet', row_id FROM fact_bet
    UNION SELECT 'withdraw', row_id FROM fact_withdraw
    UNION SELECT 'bonus', row_id FROM stage_bonus
)
SELECT l.*, if(dt >= DATE '2026-02-22' OR n.row_id IS NOT NULL, 'live', 'archive') AS tier
FROM loaded l LEFT JOIN needed n ON n.source_name = l.source_name AND n.row_id = l.row_id
