SELECT user_id, biz_date, count(*) AS bet_cnt, sum($exact(bet_amt_raw))::DOUBLE AS bet_amt,
       sum($exact(payout_amt_raw))::DOUBLE AS payout, sum($exact(profit_amt_raw))::DOUBLE AS profit
FROM fact_bet GROUP BY ALL
