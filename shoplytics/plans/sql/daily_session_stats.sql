-- Per load date: sessions, actions, sessions with an order or payment, and their share.
WITH per_session AS (
    SELECT date, session_id, count(*) AS actions,
           max(CASE WHEN order_category_ids IS NOT NULL OR pay_category_ids IS NOT NULL THEN 1 ELSE 0 END) AS bought
    FROM user_visit_action GROUP BY date, session_id
)
SELECT date, CAST(count(*) AS BIGINT) AS sessions, CAST(sum(actions) AS BIGINT) AS actions,
       CAST(sum(bought) AS BIGINT) AS buying_sessions, CAST(sum(bought) AS DOUBLE) / count(*) AS buying_share
FROM per_session GROUP BY date
