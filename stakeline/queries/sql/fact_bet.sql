SELECT DISTINCT ON (user_id, biz_date, bet_id) *
FROM stage_bet
WHERE bet_id <> ''
ORDER BY user_id, biz_date, bet_id, ingested_at DESC, row_id DESC
