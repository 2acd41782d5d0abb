-- Pays per category with the shares of their two commonest cities, rounded half to even.
WITH pays AS (
    SELECT c.city_name, unnest(list_distinct(list_filter(list_transform(string_split(pay_category_ids, ','),
        lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END), lambda x: x IS NOT NULL))) AS category_id
    FROM user_visit_action a LEFT JOIN city_info c ON a.city_id = c.city_id
    WHERE (click_category_id IS NULL OR click_category_id = -1) AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL
), counted AS (
    SELECT category_id, city_name, count(*) AS n FROM pays GROUP BY ALL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY city_name IS NULL, n DESC, city_name) AS place,
           sum(n) FILTER (city_name IS NOT NULL) OVER (PARTITION BY category_id) AS total
    FROM counted
), shares AS (
    SELECT category_id, n, CASE WHEN city_name IS NOT NULL AND place <= 2 THEN city_name ELSE '其他' END AS label,
           CASE WHEN city_name IS NOT NULL AND place <= 2 THEN place ELSE 3 END AS position, CASE WHEN city_name IS NOT NULL THEN n ELSE 0 END AS known, total
    FROM placed
    UNION ALL SELECT DISTINCT category_id, 0, '其他', 3, 0, total FROM placed
), summed AS (
    SELECT category_id, label, position, sum(n) AS pays, CAST(sum(known) AS HUGEINT) * 10000 AS part, CAST(max(total) AS HUGEINT) AS total
    FROM shares GROUP BY category_id, label, position
), rounded AS (
    SELECT *, CASE WHEN total IS NULL THEN 10000
                   ELSE part // total + CASE WHEN 2 * (part % total) > total OR (2 * (part % total) = total AND part // total % 2 = 1) THEN 1 ELSE 0 END END AS share
    FROM summed
)
SELECT category_id, CAST(sum(pays) AS BIGINT) AS pays,
       string_agg(label || ':' || CAST(share // 100 AS VARCHAR) || '.' || lpad(CAST(share % 100 AS VARCHAR), 2, '0') || '%', ', ' ORDER BY position) AS city_remark
FROM rounded GROUP BY category_id
