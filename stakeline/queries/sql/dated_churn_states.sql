WITH compared AS (
    SELECT r.*, b_gap < limits['stable_b_gap'] AS plays, r_gap < limits['stable_r_gap'] AS pays,
           b_gap >= limits['lost_b_gap'] AND r_gap >= limits['lost_r_gap'] AS gone, least(b_gap, r_gap, 99999) AS idle
    FROM dated_recency r JOIN label_parameters ON true
)
SELECT *,
       CASE WHEN b_gap IS NULL THEN if(r_gap IS NULL, '未激活', '只充不玩') WHEN r_gap IS NULL THEN '只玩不充'
            WHEN plays AND pays THEN '健康稳定' WHEN gone THEN '已流失'
            ELSE if(plays OR pays, '变慢预警', '高危流失') END AS state_4,
       CASE WHEN plays <> pays THEN if(plays, '还玩但不充', '还充但不玩') END AS sub_state,
       CASE WHEN total_recharge_count = 0 THEN if(reg_gap < 3, '新注册未充值', '注册未首充')
            WHEN total_recharge_count = 1 AND r_gap >= 7 THEN '首充未复充'
            WHEN avg_recharge_per_day >= 400 THEN '高价值用户'
            WHEN idle <= 7 THEN '活跃用户' WHEN idle < 15 THEN '沉默用户' ELSE '流失用户' END AS lifecycle_tag
FROM compared
