-- Totals per day and category over all loads, with the last load and what came late.
WITH a AS (
    SELECT date, CAST(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(action_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS DATE) AS day,
           CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                WHEN order_category_ids IS NOT NULL THEN 'order' WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind,
           CASE kind WHEN 'click' THEN CAST(click_category_id AS VARCHAR) WHEN 'order' THEN order_category_ids ELSE pay_category_ids END AS ids
    FROM user_visit_action
), e AS (
    SELECT date, day, kind, unnest(list_filter(list_transform(string_split(ids, ','),
        lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END), lambda x: x IS NOT NULL)) AS category_id
    FROM a WHERE kind IS NOT NULL AND day IS NOT NULL
)
SELECT day, category_id, count(*) FILTER (kind = 'click') AS click_count, count(*) FILTER (kind = 'order') AS order_count,
       count(*) FILTER (kind = 'pay') AS pay_count, max(date) AS last_load, count(*) FILTER (date > strftime(day, '%Y-%m-%d')) AS late_count
FROM e GROUP BY day, category_id
