-- The last-hour series before the end of the 6-second interval holding the newest admitted click.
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
), admitted AS (
    SELECT * FROM clicks WHERE user_id NOT IN (SELECT user_id FROM banned_users WHERE user_id IS NOT NULL)
), edge AS (
    SELECT (max(ms) - (max(ms) % 6000 + 6000) % 6000) + 6000 AS as_of_ms FROM admitted
), per_minute AS (
    SELECT ad_id, ms - (ms % 60000 + 60000) % 60000 AS minute_ms, CAST(count(*) AS BIGINT) AS clicks
    FROM admitted, edge
    WHERE ms >= as_of_ms - 3600000 AND ms < as_of_ms
    GROUP BY ad_id, ms - (ms % 60000 + 60000) % 60000
)
SELECT 'last_hour_ads_click' AS hash_key, ad_id AS field,
       '[' || string_agg('{"' || strftime(epoch_ms(minute_ms), '%H:%M') || '":' || CAST(clicks AS VARCHAR) || '}', ',' ORDER BY minute_ms) || ']' AS value
FROM per_minute GROUP BY ad_id
