WITH RECURSIVE details AS (
    SELECT user_id, 'card' AS kind, trim(bank_card, ' ''') AS detail FROM stage_user
    UNION SELECT user_id, 'phone', trim(phone, ' ''') FROM stage_user
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other_id
    FROM details a JOIN details b USING (kind, detail)
    WHERE regexp_full_match(detail, '[0-9]+') AND a.user_id <> b.user_id
), reachable AS (
    SELECT * FROM links
    UNION SELECT r.user_id, l.other_id FROM reachable r JOIN links l ON l.user_id = r.other_id
), members AS (SELECT user_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL)
SELECT *, (SELECT coalesce(sum($exact(bonus_amt_raw)), 0)::DOUBLE FROM members o JOIN stage_bonus USING (user_id)
           WHERE o.group_id = m.group_id) AS group_bonus_amount
FROM members m
