-- Each area's three most clicked product names, ties kept, with city shares.
WITH per_city AS (
    SELECT ci.area, p.product_name, ci.city_name, CAST(count(*) AS BIGINT) AS cnt
    FROM user_visit_action a
    JOIN city_info ci ON a.city_id = ci.city_id
    JOIN product_info p ON a.click_product_id = p.product_id
    WHERE a.click_product_id IS NOT NULL AND a.click_product_id >= 0
    GROUP BY ci.area, p.product_name, ci.city_name
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY area, product_name ORDER BY cnt DESC, city_name) AS pos,
           sum(cnt) OVER (PARTITION BY area, product_name) AS total
    FROM per_city
), grouped AS (
    SELECT area, product_name, CAST(max(total) AS BIGINT) AS click_count,
           string_agg(city_name || ':' || (CAST((CASE WHEN 2 * ((CAST(cnt AS HUGEINT)) * 10000 % (total)) > (total) OR (2 * ((CAST(cnt AS HUGEINT)) * 10000 % (total)) = (total) AND ((CAST(cnt AS HUGEINT)) * 10000 // (total)) % 2 = 1) THEN (CAST(cnt AS HUGEINT)) * 10000 // (total) + 1 ELSE (CAST(cnt AS HUGEINT)) * 10000 // (total) END) // 100 AS VARCHAR) || '.' || lpad(CAST((CASE WHEN 2 * ((CAST(cnt AS HUGEINT)) * 10000 % (total)) > (total) OR (2 * ((CAST(cnt AS HUGEINT)) * 10000 % (total)) = (total) AND ((CAST(cnt AS HUGEINT)) * 10000 // (total)) % 2 = 1) THEN (CAST(cnt AS HUGEINT)) * 10000 // (total) + 1 ELSE (CAST(cnt AS HUGEINT)) * 10000 // (total) END) % 100 AS VARCHAR), 2, '0') || '%'), ', ' ORDER BY pos) FILTER (WHERE pos <= 2) AS top,
           CAST(sum(cnt) FILTER (WHERE pos <= 2) AS BIGINT) AS listed
    FROM ordered GROUP BY area, product_name
), remarks AS (
    SELECT area, product_name, click_count,
           top || ', 其他:' || (CAST((CASE WHEN 2 * ((CAST(click_count - listed AS HUGEINT)) * 10000 % (click_count)) > (click_count) OR (2 * ((CAST(click_count - listed AS HUGEINT)) * 10000 % (click_count)) = (click_count) AND ((CAST(click_count - listed AS HUGEINT)) * 10000 // (click_count)) % 2 = 1) THEN (CAST(click_count - listed AS HUGEINT)) * 10000 // (click_count) + 1 ELSE (CAST(click_count - listed AS HUGEINT)) * 10000 // (click_count) END) // 100 AS VARCHAR) || '.' || lpad(CAST((CASE WHEN 2 * ((CAST(click_count - listed AS HUGEINT)) * 10000 % (click_count)) > (click_count) OR (2 * ((CAST(click_count - listed AS HUGEINT)) * 10000 % (click_count)) = (click_count) AND ((CAST(click_count - listed AS HUGEINT)) * 10000 // (click_count)) % 2 = 1) THEN (CAST(click_count - listed AS HUGEINT)) * 10000 // (click_count) + 1 ELSE (CAST(click_count - listed AS HUGEINT)) * 10000 // (click_count) END) % 100 AS VARCHAR), 2, '0') || '%') AS city_remark
    FROM grouped
), ranked AS (
    SELECT area, product_name, click_count,
           CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS rank, city_remark
    FROM remarks
)
SELECT * FROM ranked WHERE rank <= 3
