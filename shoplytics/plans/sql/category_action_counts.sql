-- Clicks, orders and payments per category over all actions.
WITH a AS (
    SELECT click_category_id, order_category_ids, pay_category_ids,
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
)
SELECT category_id,
       CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
FROM ev
GROUP BY category_id
