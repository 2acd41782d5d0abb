-- Per load date: all actions, those of users missing from user_info, and their share.
WITH known AS (SELECT DISTINCT user_id FROM user_info)
SELECT a.date,
       CAST(count(*) AS BIGINT) AS actions,
       CAST(count(*) FILTER (WHERE k.user_id IS NULL) AS BIGINT) AS unknown_user_actions,
       CAST(count(*) FILTER (WHERE k.user_id IS NULL) AS DOUBLE) / count(*) AS unknown_share
FROM user_visit_action a LEFT JOIN known k ON a.user_id = k.user_id
GROUP BY a.date
