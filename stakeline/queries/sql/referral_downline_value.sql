WITH RECURSIVE below AS (
    SELECT user_id AS top_id, user_id, 0 AS links FROM referral_roots WHERE NOT in_loop
    UNION ALL
    SELECT top_id, u.user_id, links + 1 FROM below b JOIN fact_user u ON u.parent_user_id = b.user_id
)
SELECT top_id AS user_id, count(*) FILTER (links = 1) AS direct_invitees, count(*) AS downline_users,
       max(links) AS downline_levels, count(*) FILTER (total_recharge_count > 0) AS downline_payers,
       sum($exact(total_recharge_amount))::DOUBLE AS downline_recharge_amount
FROM below JOIN user_features USING (user_id)
WHERE links > 0
GROUP BY top_id
