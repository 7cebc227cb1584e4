SELECT (3 - grouping(game_type) - grouping(platform_name) - grouping(sub_game_name))::INTEGER AS detail_level,
       currency, game_type, platform_name, sub_game_name, count(*) AS bet_count, count(DISTINCT user_id) AS player_count,
       sum($exact(bet_amt_raw))::DOUBLE AS bet_amount, sum($exact(payout_amt_raw))::DOUBLE AS payout_amount,
       sum($exact(profit_amt_raw))::DOUBLE AS player_profit, (0 - player_profit) / nullif(bet_amount, 0) AS house_margin
FROM fact_bet GROUP BY currency, ROLLUP (game_type, platform_name, sub_game_name)
