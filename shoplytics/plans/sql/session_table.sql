-- One row per session with its times, pages and kinds of actions.
WITH a AS (
    SELECT session_id, user_id, page_id,
           CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(action_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
           CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                WHEN order_category_ids IS NOT NULL THEN 'order'
                WHEN pay_category_ids IS NOT NULL THEN 'pay'
                WHEN search_keyword IS NOT NULL THEN 'search' END AS kind
    FROM user_visit_action
), s AS (
    SELECT session_id, min(user_id) AS user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS actions,
           count(*) FILTER (kind = 'search') AS searches, count(*) FILTER (kind = 'click') AS clicks,
           count(*) FILTER (kind = 'order') AS orders, count(*) FILTER (kind = 'pay') AS pays
    FROM a GROUP BY session_id
)
SELECT session_id, s.user_id, started_at, ended_at,
       (SELECT min(page_id) FROM a WHERE a.session_id = s.session_id AND a.ts = s.started_at) AS entry_page,
       (SELECT max(page_id) FROM a WHERE a.session_id = s.session_id AND a.ts = s.ended_at) AS exit_page,
       actions, searches, clicks, orders, pays
FROM s
