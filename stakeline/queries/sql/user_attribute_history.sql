WITH loads AS (SELECT DISTINCT user_id, ingested_at AS valid_from FROM stage_user),
     known AS (
         SELECT DISTINCT ON (l.user_id, valid_from) l.*, vip_level, channel_raw, account_status_raw
         FROM loads l JOIN stage_user s ON s.user_id = l.user_id AND s.ingested_at <= l.valid_from
         ORDER BY l.user_id, valid_from, coalesce(last_login_time, register_time) DESC NULLS LAST, ingested_at DESC,
                  row_id DESC
     ),
     changes AS (
         SELECT * FROM known
         QUALIFY (vip_level, channel_raw, account_status_raw) IS DISTINCT FROM
                 lag((vip_level, channel_raw, account_status_raw)) OVER (PARTITION BY user_id ORDER BY valid_from)
     )
SELECT *, (row_number() OVER periods)::INTEGER AS period_no, lead(valid_from) OVER periods AS valid_to
FROM changes
WINDOW periods AS (PARTITION BY user_id ORDER BY valid_from)
