SELECT as_of_date, IF(submit_time::DATE <= as_of_date, 'payout', 'review') AS queue_name, pay_channel,
       count(*) AS open_count, count(DISTINCT user_id) AS user_count,
       sum($exact(withdraw_amt_raw))::DOUBLE AS open_amount, max(as_of_date - apply_time::DATE) AS oldest_days,
       count(*) FILTER (as_of_date - apply_time::DATE >= 3) AS beyond_window_count
FROM fact_withdraw
JOIN (SELECT range::DATE AS as_of_date FROM range(DATE '2026-02-01', DATE '2026-03-29', INTERVAL 1 DAY))
  ON apply_time::DATE <= as_of_date
WHERE finish_time::DATE > as_of_date
   OR finish_time IS NULL AND coalesce(status_raw, '') NOT IN ('三方付款成功', '三方付款失败', '审核拒绝')
GROUP BY ALL
