-- Clicks against impressions per area and ad.
WITH c AS (
    SELECT area, ad_id, count(*) AS clicks FROM (
    SELECT record_id, CAST(f[1] AS BIGINT) AS ms, f[2] AS area, f[4] AS user_id, f[5] AS ad_id
    FROM (SELECT record_id, string_split(value, ',') AS f FROM ads_log WHERE value IS NOT NULL)
    WHERE len(f) >= 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775) GROUP BY area, ad_id
), i AS (
    SELECT area, ad_id, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions FROM ad_impressions GROUP BY area, ad_id
)
SELECT area, ad_id, coalesce(clicks, 0) AS clicks, coalesce(impressions, 0) AS impressions,
       CASE WHEN impressions > 0 THEN coalesce(clicks, 0) / impressions END AS click_through
FROM c FULL JOIN i USING (area, ad_id)
