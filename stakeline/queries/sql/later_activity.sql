-- What each user did in the two weeks after the held-out day.
SELECT user_id,
       EXISTS (FROM fact_bet f WHERE f.user_id = u.user_id AND f.biz_date BETWEEN '2026-03-15' AND '2026-03-28') AS has_bet,
       EXISTS (FROM paid_orders f WHERE f.user_id = u.user_id AND f.biz_date BETWEEN '2026-03-15' AND '2026-03-28') AS has_paid,
       (SELECT coalesce(sum($exact(pay_amt_raw)), 0) FROM paid_orders f
        WHERE f.user_id = u.user_id AND f.biz_date BETWEEN '2026-03-15' AND '2026-03-28') AS paid
FROM fact_user u
