-- Clicks per day, area, city and ad.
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
)
SELECT day, area, city, ad_id, CAST(count(*) AS BIGINT) AS clicks FROM clicks GROUP BY day, area, city, ad_id
