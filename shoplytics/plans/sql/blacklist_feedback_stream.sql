-- The final blacklist of the feedback loop with 2-second batches by arrival time.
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
), open AS (
    SELECT day, user_id, ad_id, CAST(floor(epoch_us(arrival_ts) / 2000000) AS BIGINT) AS lb
    FROM clicks WHERE user_id NOT IN (SELECT user_id FROM banned_users WHERE user_id IS NOT NULL)
), per_batch AS (
    SELECT day, user_id, ad_id, lb, count(*) AS n FROM open GROUP BY day, user_id, ad_id, lb
), running AS (
    SELECT user_id, lb, sum(n) OVER (PARTITION BY day, user_id, ad_id ORDER BY lb ROWS UNBOUNDED PRECEDING) AS total
    FROM per_batch
), joined AS (
    SELECT user_id, min(lb) AS ban_lb FROM running WHERE total > 100 GROUP BY user_id
)
SELECT user_id, CAST(NULL AS TIMESTAMPTZ) AS banned_from FROM banned_users WHERE user_id IS NOT NULL
UNION ALL
SELECT user_id, timezone('UTC', make_timestamp((ban_lb + 1) * 2000000)) AS banned_from FROM joined
