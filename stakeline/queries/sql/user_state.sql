WITH compared AS (
    SELECT *, coalesce(bet_drop < limits['bet_drop'], false) AS bets_less,
           coalesce(rech_drop < limits['rech_drop'], false) AS pays_less,
           coalesce(wd_rate_long >= limits['wd_rate_long'], false) AS cashes_out,
           limits['pay_friction_fail_rate'] AS friction
    FROM dated_churn_states LEFT JOIN dated_window_metrics USING (user_id, as_of_date) JOIN label_parameters ON true
)
SELECT user_id, as_of_date, last_bet_day, last_recharge_day, last_withdraw_day, b_gap, r_gap,
       state_4, lifecycle_tag, sub_state, COLUMNS('_drop$|_rate_|^p_(short|long)$'),
       if(bets_less, if(pays_less, '双衰减', '投注衰减'), if(pays_less, '充值衰减', '稳定')) AS reason_code,
       if(cashes_out, '资金回收型', '正常循环') AS funding_type,
       if(pay_fail_rate_short >= friction, '支付摩擦-急', if(pay_fail_rate_long >= friction, '支付摩擦-持续', '支付正常'))
           AS pay_friction_tag,
       CASE WHEN p_short < 0 AND (bets_less OR pays_less OR state_4 IN ('变慢预警', '高危流失')) THEN '亏损型衰减'
            WHEN p_short > 0 AND cashes_out THEN '盈利型退出/回收'
            WHEN (p_short < 0) <> (p_long < 0) THEN '高波动型'
            WHEN p_short IS NOT NULL THEN '均衡型自然衰减' END AS profit_reason_tag
FROM compared
