-- Deliveries per day and ad; one repeats another if the same click arrived in the 24 hours before.
WITH clicks AS (
    SELECT record_id, arrival_ts, CAST(epoch_ms(CAST(split_part(value, ',', 1) AS BIGINT)) AS DATE) AS day,
           split_part(value, ',', 4) AS user_id, split_part(value, ',', 5) AS ad_id, array_to_string(str_split(value, ',')[1:5], ',') AS click
    FROM ads_log WHERE regexp_matches(value, '^[+-]?[0-9]+(,[^,]*){4}')
), judged AS (
    SELECT *, coalesce(arrival_ts - lag(arrival_ts) OVER (PARTITION BY click ORDER BY arrival_ts, record_id) <= INTERVAL 24 HOUR, false) AS again,
           user_id IN (SELECT user_id FROM banned_users WHERE user_id IS NOT NULL) AS is_banned
    FROM clicks
)
SELECT day, ad_id, count(*) AS deliveries, count(*) FILTER (again) AS repeated,
       count(*) FILTER (NOT again AND is_banned) AS banned, count(*) FILTER (NOT again AND NOT is_banned) AS billable
FROM judged GROUP BY day, ad_id
