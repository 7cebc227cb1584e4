SELECT user_id, biz_date, count(*) AS bonus_cnt, sum($exact(bonus_amt_raw))::DOUBLE AS bonus_amt
FROM stage_bonus GROUP BY ALL
