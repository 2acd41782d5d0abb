-- Top ten sessions per top category, clicks only.
WITH a AS (
    SELECT session_id, click_category_id, order_category_ids, pay_category_ids,
           CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                WHEN order_category_ids IS NOT NULL THEN 'order'
                WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
    FROM user_visit_action
), ev AS (
    SELECT kind, click_category_id AS category_id FROM a WHERE kind = 'click'
    UNION ALL
    SELECT kind, unnest(list_filter(list_transform(string_split(order_category_ids, ','),
        lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END),
        lambda x: x IS NOT NULL)) FROM a WHERE kind = 'order'
    UNION ALL
    SELECT kind, unnest(list_filter(list_transform(string_split(pay_category_ids, ','),
        lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END),
        lambda x: x IS NOT NULL)) FROM a WHERE kind = 'pay'
), counts AS (
    SELECT category_id,
           CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
           CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
           CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
    FROM ev GROUP BY category_id
), top AS (
    SELECT category_id FROM counts
    ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10
), touched AS (
    SELECT session_id, kind, click_category_id AS category_id FROM a WHERE kind = 'click'
    UNION ALL
    SELECT session_id, kind, unnest(list_distinct(list_filter(list_transform(string_split(order_category_ids, ','),
        lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END),
        lambda x: x IS NOT NULL))) FROM a WHERE kind = 'order'
    UNION ALL
    SELECT session_id, kind, unnest(list_distinct(list_filter(list_transform(string_split(pay_category_ids, ','),
        lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END),
        lambda x: x IS NOT NULL))) FROM a WHERE kind = 'pay'
), per_session AS (
    SELECT category_id, session_id, CAST(count(*) AS BIGINT) AS action_count
    FROM touched WHERE kind IN ('click') AND category_id IN (SELECT category_id FROM top)
    GROUP BY category_id, session_id
), ranked AS (
    SELECT category_id,
           CAST(row_number() OVER (PARTITION BY category_id ORDER BY action_count DESC, session_id) AS INTEGER) AS rank,
           session_id, action_count
    FROM per_session
)
SELECT * FROM ranked WHERE rank <= 10
