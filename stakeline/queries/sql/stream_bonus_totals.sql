SELECT biz_date, bonus_type, count(*) AS bonus_cnt, sum($exact(bonus_amt_raw))::DOUBLE AS bonus_amt,
       count(DISTINCT user_id) AS user_count
FROM stage_bonus GROUP BY ALL
