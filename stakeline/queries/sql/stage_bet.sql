SELECT * EXCLUDE (bet_date) REPLACE (
           $id(user_id) AS user_id, $id(bet_id) AS bet_id, $amount(bet_amt_raw) AS bet_amt_raw,
           $amount(payout_amt_raw) AS payout_amt_raw, $amount(profit_amt_raw) AS profit_amt_raw),
       $day(bet_date) AS biz_date
FROM raw_bet
WHERE $id(user_id) <> ''
