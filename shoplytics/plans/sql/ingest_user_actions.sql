-- Normalised actions: typed date and time, action kind, id lists as arrays; unreadable times left out.
WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(action_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM user_visit_action
)
SELECT TRY_CAST(date AS DATE) AS date, user_id, session_id, page_id, ts AS action_time,
       CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
            WHEN order_category_ids IS NOT NULL THEN 'order'
            WHEN pay_category_ids IS NOT NULL THEN 'pay'
            WHEN search_keyword IS NOT NULL THEN 'search'
            ELSE 'other' END AS action_kind,
       search_keyword,
       CASE WHEN click_category_id <> -1 THEN click_category_id END AS click_category_id,
       CASE WHEN click_product_id <> -1 THEN click_product_id END AS click_product_id,
       list_filter(list_transform(string_split(order_category_ids, ','),
           lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END),
           lambda x: x IS NOT NULL) AS order_category_ids,
       list_filter(list_transform(string_split(order_product_ids, ','),
           lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END),
           lambda x: x IS NOT NULL) AS order_product_ids,
       list_filter(list_transform(string_split(pay_category_ids, ','),
           lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END),
           lambda x: x IS NOT NULL) AS pay_category_ids,
       list_filter(list_transform(string_split(pay_product_ids, ','),
           lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END),
           lambda x: x IS NOT NULL) AS pay_product_ids,
       city_id
FROM timed WHERE ts IS NOT NULL
