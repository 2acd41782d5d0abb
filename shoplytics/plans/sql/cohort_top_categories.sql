-- The ten leading categories within the report cohort.
WITH cohort AS (
    SELECT a.date, a.user_id, a.session_id, a.page_id, a.action_time, a.search_keyword,
           a.click_category_id, a.click_product_id, a.order_category_ids, a.order_product_ids,
           a.pay_category_ids, a.pay_product_ids, a.city_id
    FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
    WHERE a.date >= '2025-03-03' AND a.date <= '2025-03-12' AND u.age >= 20 AND u.age <= 50
),
a AS (
    SELECT session_id, click_category_id, order_category_ids, pay_category_ids,
           CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
                WHEN order_category_ids IS NOT NULL THEN 'order'
                WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind
    FROM cohort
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
