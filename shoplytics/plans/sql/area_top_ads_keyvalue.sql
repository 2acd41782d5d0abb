-- Top ads per day and area as JSON entries.
WITH fields AS (
    SELECT record_id, arrival_ts, value, string_split(value, ',') AS f FROM ads_log
), parsed AS (
    SELECT record_id, arrival_ts, f,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS ms
    FROM fields WHERE value IS NOT NULL AND len(f) >= 5
), clicks AS (
    SELECT record_id, arrival_ts, ms,
           timezone('UTC', epoch_ms(ms)) AS click_ts,
           CAST(epoch_ms(ms) AS DATE) AS day,
           strftime(epoch_ms(ms), '%H:%M') AS minute,
           f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id
    FROM parsed WHERE ms BETWEEN -9223372036854775 AND 9223372036854775
), per_ad AS (
    SELECT day, area, ad_id, CAST(count(*) AS BIGINT) AS clicks FROM clicks GROUP BY day, area, ad_id
), ranked AS (
    SELECT day, area,
           CAST(row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC,
                (CASE WHEN regexp_full_match(ad_id, '[+-]?[0-9]+') THEN TRY_CAST(ad_id AS BIGINT) END) ASC NULLS LAST,
                ad_id) AS INTEGER) AS rank,
           ad_id, clicks
    FROM per_ad
), top AS (SELECT * FROM ranked WHERE rank <= 3)
SELECT 'area:ads:top3:' || strftime(day, '%Y-%m-%d') AS hash_key, area AS field,
       '[' || string_agg('{' || to_json(ad_id) || ':' || CAST(clicks AS VARCHAR) || '}', ',' ORDER BY rank) || ']' AS value
FROM top GROUP BY day, area
