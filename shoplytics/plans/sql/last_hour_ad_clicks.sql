-- Clicks per ad and minute in the hour before 2025-03-16 00:00 UTC.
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
), recent AS (
    SELECT ad_id, ms - (ms % 60000 + 60000) % 60000 AS minute_ms FROM clicks
    WHERE click_ts >= TIMESTAMPTZ '2025-03-15 23:00:00+00' AND click_ts < TIMESTAMPTZ '2025-03-16 00:00:00+00'
), per_minute AS (
    SELECT ad_id, minute_ms, CAST(count(*) AS BIGINT) AS clicks FROM recent GROUP BY ad_id, minute_ms
)
SELECT ad_id, timezone('UTC', epoch_ms(minute_ms)) AS minute, strftime(epoch_ms(minute_ms), '%H:%M') AS label, clicks
FROM per_minute
