-- Orders credited to the ad that their user clicked last in the day before.
WITH c AS (
    SELECT record_id, CAST(f[1] AS BIGINT) AS ms, f[2] AS area, f[4] AS user_id, f[5] AS ad_id
    FROM (SELECT record_id, string_split(value, ',') AS f FROM ads_log WHERE value IS NOT NULL)
    WHERE len(f) >= 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
), o AS (
    SELECT row_number() OVER () AS id, CAST(user_id AS VARCHAR) AS user_id, epoch_ms(ts) AS ms
    FROM (SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(action_time, 'T', ' ') AS TIMESTAMP) END AS ts FROM user_visit_action)
    WHERE coalesce(click_category_id, -1) = -1 AND order_category_ids IS NOT NULL AND ts IS NOT NULL
), credited AS (
    SELECT o.id, o.user_id, c.ad_id FROM o JOIN c ON c.user_id = o.user_id AND c.ms BETWEEN o.ms - 86400000 AND o.ms
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY c.ms DESC, c.record_id DESC) = 1
), won AS (
    SELECT ad_id, count(*) AS orders, count(DISTINCT user_id) AS buyers FROM credited GROUP BY ad_id
)
SELECT ad_id, count(*) AS clicks, coalesce(any_value(orders), 0) AS orders, coalesce(any_value(buyers), 0) AS buyers
FROM c LEFT JOIN won USING (ad_id) GROUP BY ad_id
