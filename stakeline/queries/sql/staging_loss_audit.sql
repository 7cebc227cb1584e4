WITH traced AS (
    SELECT 'user' AS source_name, r.dt, r.user_id, 'none needed' AS record_id, f.row_id AS fact_id, f.biz_date
    FROM raw_user r LEFT JOIN fact_user f USING (row_id)
    UNION ALL SELECT 'recharge', r.dt, r.user_id, $order_id(r.order_id), f.row_id, f.biz_date
    FROM raw_recharge r LEFT JOIN fact_recharge f USING (row_id)
    UNION ALL SELECT 'bet', r.dt, r.user_id, $id(r.bet_id), f.row_id, f.biz_date
    FROM raw_bet r LEFT JOIN fact_bet f USING (row_id)
    UNION ALL SELECT 'withdraw', r.dt, r.user_id, $id(r.withdraw_id), f.row_id, f.biz_date
    FROM raw_withdraw r LEFT JOIN fact_withdraw f USING (row_id)
    UNION ALL SELECT 'bonus', r.dt, r.user_id, 'none needed', f.row_id, f.biz_date
    FROM raw_bonus r LEFT JOIN stage_bonus f USING (row_id)
), classed AS (
    SELECT *, CASE WHEN coalesce($id(user_id), '') = '' THEN 'no_user_id'
                   WHEN source_name = 'bonus' AND fact_id IS NULL THEN 'other_file'
                   WHEN coalesce(record_id, '') = '' THEN 'no_record_id'
                   WHEN fact_id IS NULL THEN 'superseded' ELSE 'fact' END AS fate
    FROM traced
)
SELECT source_name, dt, count(*) AS raw_rows, count(*) FILTER (fate = 'no_user_id') AS no_user_id,
       count(*) FILTER (fate = 'other_file') AS other_file, count(*) FILTER (fate = 'no_record_id') AS no_record_id,
       count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'fact') AS fact_rows,
       count(*) FILTER (fate = 'fact' AND biz_date IS NULL) AS undated_facts
FROM classed GROUP BY ALL
