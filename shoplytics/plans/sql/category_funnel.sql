-- Sessions that clicked on, then ordered from, then paid in each leading category.
WITH top AS (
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
    ), ranked AS (
        SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank,
               category_id, click_count, order_count, pay_count
        FROM counts
    )
    SELECT * FROM ranked WHERE rank <= 10
), t AS (
    SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(action_time, 'T', ' ') AS TIMESTAMP) END AS ts FROM user_visit_action
), timed AS (
    SELECT *, click_category_id IS NOT NULL AND click_category_id <> -1 AS clicks FROM t WHERE ts IS NOT NULL
), clicked AS (
    SELECT click_category_id AS category_id, session_id, min(ts) AS since FROM timed WHERE clicks GROUP BY ALL
), orders AS (
    SELECT unnest(list_distinct(list_filter(list_transform(string_split(order_category_ids, ','), lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END), lambda x: x IS NOT NULL))) AS category_id, session_id, ts
    FROM timed WHERE NOT clicks AND order_category_ids IS NOT NULL
), ordered AS (
    SELECT category_id, session_id, min(ts) AS since FROM orders JOIN clicked USING (category_id, session_id) WHERE ts >= since GROUP BY ALL
), pays AS (
    SELECT unnest(list_distinct(list_filter(list_transform(string_split(pay_category_ids, ','), lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END), lambda x: x IS NOT NULL))) AS category_id, session_id, ts
    FROM timed WHERE NOT clicks AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL
), paid AS (
    SELECT DISTINCT category_id, session_id FROM pays JOIN ordered USING (category_id, session_id) WHERE ts >= since
)
SELECT rank, category_id,
       (SELECT count(*) FROM clicked c WHERE c.category_id = top.category_id) AS clicked_sessions,
       (SELECT count(*) FROM ordered o WHERE o.category_id = top.category_id) AS ordered_sessions,
       (SELECT count(*) FROM paid p WHERE p.category_id = top.category_id) AS paid_sessions
FROM top
