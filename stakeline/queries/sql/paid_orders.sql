SELECT * FROM fact_recharge WHERE status_raw = '充值成功'
