WITH recharges_before AS (FROM raw_recharge WHERE ingested_at < '2026-03-29'),
     withdrawals_before AS (FROM raw_withdraw WHERE ingested_at < '2026-03-29'),
     bets_before AS (FROM raw_bet WHERE ingested_at < '2026-03-29'),
     claims_before AS (FROM raw_bonus WHERE ingested_at < '2026-03-29'),
     ledger_before AS (FROM manifest_files WHERE inserted_at < '2026-03-29')
SELECT user_id, biz_date, measure, coalesce(b.value, 0) AS value_before, coalesce(a.value, 0) AS value
FROM profile_figures a
FULL JOIN $query(profile_figures, raw_recharge=recharges_before, raw_withdraw=withdrawals_before, raw_bet=bets_before,
                 raw_bonus=claims_before, manifest_files=ledger_before) b USING (user_id, biz_date, measure)
WHERE a.value IS DISTINCT FROM b.value
