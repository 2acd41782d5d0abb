-- Conversion along flow 1..7 within the report cohort.
WITH cohort AS (
    SELECT a.date, a.user_id, a.session_id, a.page_id, a.action_time, a.search_keyword,
           a.click_category_id, a.click_product_id, a.order_category_ids, a.order_product_ids,
           a.pay_category_ids, a.pay_product_ids, a.city_id
    FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
    WHERE a.date >= '2025-03-03' AND a.date <= '2025-03-12' AND u.age >= 20 AND u.age <= 50
),
timed AS (
    SELECT session_id, page_id, try_strptime(replace(action_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts
    FROM cohort
    WHERE regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
), kept AS (
    SELECT * FROM timed WHERE ts IS NOT NULL AND page_id BETWEEN 1 AND 7
), pairs AS (
    SELECT page_id AS a, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS b FROM kept
), tr AS (
    SELECT a, b, CAST(count(*) AS BIGINT) AS n FROM pairs WHERE a BETWEEN 1 AND 6 AND b = a + 1 GROUP BY a, b
), fa AS (
    SELECT page_id AS a, CAST(count(*) AS BIGINT) AS n FROM kept GROUP BY page_id
)
SELECT tr.a AS from_page, tr.b AS to_page, CAST(tr.a AS VARCHAR) || '->' || CAST(tr.b AS VARCHAR) AS step,
       tr.n AS transitions, fa.n AS from_actions, (CAST((CASE WHEN 2 * ((CAST(tr.n AS HUGEINT)) * 10000 % (fa.n)) > (fa.n) OR (2 * ((CAST(tr.n AS HUGEINT)) * 10000 % (fa.n)) = (fa.n) AND ((CAST(tr.n AS HUGEINT)) * 10000 // (fa.n)) % 2 = 1) THEN (CAST(tr.n AS HUGEINT)) * 10000 // (fa.n) + 1 ELSE (CAST(tr.n AS HUGEINT)) * 10000 // (fa.n) END) // 100 AS VARCHAR) || '.' || lpad(CAST((CASE WHEN 2 * ((CAST(tr.n AS HUGEINT)) * 10000 % (fa.n)) > (fa.n) OR (2 * ((CAST(tr.n AS HUGEINT)) * 10000 % (fa.n)) = (fa.n) AND ((CAST(tr.n AS HUGEINT)) * 10000 // (fa.n)) % 2 = 1) THEN (CAST(tr.n AS HUGEINT)) * 10000 // (fa.n) + 1 ELSE (CAST(tr.n AS HUGEINT)) * 10000 // (fa.n) END) % 100 AS VARCHAR), 2, '0') || '%') AS rate
FROM tr JOIN fa ON tr.a = fa.a
