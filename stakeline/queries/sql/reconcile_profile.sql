WITH facts AS (
    SELECT 'bonus' AS source_name, biz_date, bonus_amt_raw AS amount FROM stage_bonus
    UNION ALL SELECT 'bet', biz_date, bet_amt_raw FROM fact_bet
    UNION ALL SELECT 'recharge', biz_date, if(status_raw = '充值成功', pay_amt_raw, 0) FROM fact_recharge
    UNION ALL SELECT 'withdraw', biz_date, if(status_raw = '三方付款成功', withdraw_amt_raw, 0) FROM fact_withdraw
), fact_side AS (
    SELECT source_name, biz_date, count(*) AS fact_count, sum($exact(amount))::DOUBLE AS fact_amount FROM facts GROUP BY ALL
), measures AS (
    SELECT biz_date, unnest(['bonus', 'bet', 'recharge', 'withdraw']) AS source_name,
           unnest([bonus_cnt, bet_cnt, recharge_cnt_total, withdraw_cnt_total]) AS n,
           unnest([bonus_amt, bet_amt, recharge_amt_success, withdraw_amt_success]) AS amount
    FROM user_profile_daily
), profile_side AS (
    SELECT source_name, biz_date, sum(n)::BIGINT AS profile_count, sum($exact(amount))::DOUBLE AS profile_amount
    FROM measures GROUP BY ALL
)
SELECT f.*, profile_count, profile_amount,
       fact_count = profile_count AND abs(fact_amount - profile_amount) <= 0.000001 AS passed
FROM fact_side f JOIN profile_side p ON p.source_name = f.source_name AND p.biz_date IS NOT DISTINCT FROM f.biz_date
