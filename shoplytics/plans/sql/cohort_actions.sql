-- Actions of known users in the report cohort.
WITH cohort AS (
    SELECT a.date, a.user_id, a.session_id, a.page_id, a.action_time, a.search_keyword,
           a.click_category_id, a.click_product_id, a.order_category_ids, a.order_product_ids,
           a.pay_category_ids, a.pay_product_ids, a.city_id
    FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
    WHERE a.date >= '2025-03-03' AND a.date <= '2025-03-12' AND u.age >= 20 AND u.age <= 50
)
SELECT * FROM cohort
