SELECT 'user' AS source_name, dt, file_hash, ingested_at FROM raw_user
UNION ALL SELECT 'recharge', dt, file_hash, ingested_at FROM raw_recharge
UNION ALL SELECT 'bet', dt, file_hash, ingested_at FROM raw_bet
UNION ALL SELECT 'withdraw', dt, file_hash, ingested_at FROM raw_withdraw
UNION ALL SELECT 'bonus', dt, file_hash, ingested_at FROM raw_bonus
