WITH records AS (
    SELECT 'user' AS source_name, user_id AS record_id, channel_raw, account_status_raw AS status_raw FROM fact_user
    UNION ALL SELECT 'recharge', order_id, channel_source, status_raw FROM fact_recharge
    UNION ALL SELECT 'withdraw', withdraw_id, channel_source, status_raw FROM fact_withdraw
)
SELECT *,
       CASE WHEN channel_raw = '转盘' THEN 'wheel' ELSE channel_raw END AS std_channel,
       coalesce(channel_raw IN ('default', 'wheel', '转盘'), false) AS channel_mapped,
       CASE WHEN source_name || ':' || status_raw IN ('user:正常', 'recharge:充值成功', 'withdraw:三方付款成功') THEN 'success'
            WHEN source_name || ':' || status_raw IN ('user:冻结', 'user:停用', 'recharge:支付中', 'recharge:充值失败',
                                                      'withdraw:三方付款失败', 'withdraw:审核拒绝') THEN 'failure'
            ELSE 'unknown' END AS status_class
FROM records
