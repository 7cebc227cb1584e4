SELECT user_id, biz_date,
       sum(if(status_raw = '三方付款成功', $exact(withdraw_amt_raw), 0))::DOUBLE AS withdraw_amt_success,
       count(*) FILTER (status_raw = '三方付款成功') AS withdraw_cnt_success,
       count(*) AS withdraw_cnt_total,
       count(*) FILTER (status_raw = '三方付款失败') AS withdraw_cnt_fail,
       count(*) FILTER (status_raw = '审核拒绝') AS withdraw_cnt_reject
FROM fact_withdraw GROUP BY ALL
