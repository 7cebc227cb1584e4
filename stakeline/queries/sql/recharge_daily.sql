SELECT user_id, biz_date,
       sum(if(status_raw = '充值成功', $exact(pay_amt_raw), 0))::DOUBLE AS recharge_amt_success,
       count(*) FILTER (status_raw = '充值成功') AS recharge_cnt_success,
       count(*) AS recharge_cnt_total,
       count(*) FILTER (status_raw = '支付中') AS recharge_cnt_fail
FROM fact_recharge GROUP BY ALL
