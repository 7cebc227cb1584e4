SELECT * FROM fact_recharge
