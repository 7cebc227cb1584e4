WITH lists AS (
    SELECT 'by_id' AS list_name, row_number() OVER (ORDER BY user_id) AS list_rank, user_id
    FROM audit_user_ids WHERE user_id IN ('7000001', '07000001', '12345')
    UNION ALL SELECT 'text_order', row_number() OVER (ORDER BY user_id DESC), user_id FROM audit_user_ids
    UNION ALL SELECT 'numeric_order', row_number() OVER (ORDER BY numeric_id DESC NULLS LAST, user_id), user_id
    FROM audit_user_ids
)
SELECT list_name, list_rank::INTEGER AS list_rank, user_id, state_4, sub_state, last_bet_day, last_recharge_day
FROM lists JOIN dated_churn_states USING (user_id)
WHERE list_rank <= 10
