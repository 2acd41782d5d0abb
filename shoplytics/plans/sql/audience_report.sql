-- Users and their actions per area, gender and profession, with all subtotals.
WITH versions AS (
    SELECT user_id, nullif(nullif(CASE lower(trim(gender)) WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE lower(trim(gender)) END, ''), 'unknown') AS gender,
           nullif(nullif(lower(trim(professional)), ''), 'unknown') AS professional
    FROM user_info
), profiles AS (
    SELECT user_id, min(gender) AS gender, min(professional) AS professional FROM versions GROUP BY user_id
), acts AS (
    SELECT a.user_id, coalesce(nullif(c.area, ''), 'unknown') AS area, coalesce(p.gender, 'unknown') AS gender, coalesce(p.professional, 'unknown') AS professional,
           click_category_id IS NOT NULL AND click_category_id <> -1 AS click, order_category_ids IS NOT NULL AS ordered, pay_category_ids IS NOT NULL AS paid
    FROM user_visit_action a LEFT JOIN city_info c ON a.city_id = c.city_id LEFT JOIN profiles p ON a.user_id = p.user_id
)
SELECT concat_ws(',', CASE WHEN grouping(area) = 0 THEN 'area' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                 CASE WHEN grouping(professional) = 0 THEN 'professional' END) AS level,
       CASE WHEN grouping(area) = 0 THEN area ELSE 'all' END AS area, CASE WHEN grouping(gender) = 0 THEN gender ELSE 'all' END AS gender,
       CASE WHEN grouping(professional) = 0 THEN professional ELSE 'all' END AS professional,
       count(DISTINCT user_id) AS users, count(*) FILTER (click) AS clicks, count(*) FILTER (NOT click AND ordered) AS orders,
       count(*) FILTER (NOT click AND NOT ordered AND paid) AS pays
FROM acts GROUP BY CUBE (acts.area, acts.gender, acts.professional)
