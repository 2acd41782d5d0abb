-- One row per category touched by a click, order or payment.
WITH a AS (
    SELECT session_id, user_id, date, click_category_id, order_category_ids, pay_category_ids,
           CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                WHEN order_category_ids IS NOT NULL THEN 'order'
                WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
    FROM user_visit_action
)
SELECT session_id, user_id, date, kind AS action_kind, click_category_id AS category_id FROM a WHERE kind = 'click'
UNION ALL
SELECT session_id, user_id, date, kind, unnest(list_filter(list_transform(string_split(order_category_ids, ','),
    lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END),
    lambda x: x IS NOT NULL)) FROM a WHERE kind = 'order'
UNION ALL
SELECT session_id, user_id, date, kind, unnest(list_filter(list_transform(string_split(pay_category_ids, ','),
    lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END),
    lambda x: x IS NOT NULL)) FROM a WHERE kind = 'pay'
