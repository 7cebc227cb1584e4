WITH loaded_orders AS (
    SELECT 'recharge' AS kind, order_id AS id, status_raw FROM stage_recharge WHERE dt = '2026-03-28'
    UNION SELECT 'withdraw', withdraw_id, status_raw FROM stage_withdraw WHERE dt = '2026-03-28'
), changed AS (SELECT kind, id FROM loaded_orders WHERE id <> '' GROUP BY ALL HAVING count(status_raw) > 1)
SELECT DATE '2026-03-28' AS dt, count(*) AS overview_rows, max(as_of_date) AS overview_date,
       (SELECT count(s.last_login_time) FROM stage_user s WHERE s.dt = '2026-03-28') AS user_login_updates,
       (SELECT count(*) FROM changed) AS order_state_updates
FROM user_overview
