WITH RECURSIVE reached AS (
    SELECT user_id, user_id AS root_user_id, 0 AS chain_depth
    FROM fact_user u WHERE NOT EXISTS (FROM fact_user p WHERE p.user_id = u.parent_user_id)
    UNION ALL
    SELECT u.user_id, root_user_id, chain_depth + 1 FROM reached r JOIN fact_user u ON u.parent_user_id = r.user_id
)
SELECT user_id, root_user_id, chain_depth, root_user_id IS NULL AS in_loop FROM fact_user LEFT JOIN reached USING (user_id)
