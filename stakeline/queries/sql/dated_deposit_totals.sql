SELECT user_id, as_of_date, count(*) FILTER (status_raw = '充值成功') AS total_recharge_count,
       sum(if(status_raw = '充值成功', $exact(pay_amt_raw), 0))::DOUBLE AS total_recharge_amount
FROM fact_recharge JOIN as_of_days ON biz_date <= as_of_date
GROUP BY ALL
