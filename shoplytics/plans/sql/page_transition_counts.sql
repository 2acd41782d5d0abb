-- Every page-to-next-page transition within sessions.
WITH timed AS (
    SELECT session_id, page_id, try_strptime(replace(action_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts
    FROM user_visit_action
    WHERE regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
), kept AS (
    SELECT * FROM timed WHERE ts IS NOT NULL
), pairs AS (
    SELECT page_id AS a, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS b FROM kept
), tr AS (
    SELECT a, b, CAST(count(*) AS BIGINT) AS n FROM pairs WHERE b IS NOT NULL GROUP BY a, b
), fa AS (
    SELECT page_id AS a, CAST(count(*) AS BIGINT) AS n FROM kept GROUP BY page_id
)
SELECT tr.a AS from_page, tr.b AS to_page, tr.n AS transitions, fa.n AS from_actions
FROM tr JOIN fa ON tr.a = fa.a
