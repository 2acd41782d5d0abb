-- One row per burst of a user's clicks on an ad; more than five minutes without a click end a burst.
WITH clicks AS (
    SELECT epoch_ms(CAST(split_part(value, ',', 1) AS BIGINT)) AS t, split_part(value, ',', 4) AS user_id, split_part(value, ',', 5) AS ad_id
    FROM ads_log WHERE regexp_matches(value, '^[+-]?[0-9]+(,[^,]*){4}')
), marked AS (
    SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS begins
    FROM clicks WINDOW w AS (PARTITION BY user_id, ad_id ORDER BY t)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id, ad_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT user_id, ad_id, CAST(min(t) AS TIMESTAMPTZ) AS burst_start, CAST(max(t) AS TIMESTAMPTZ) AS burst_end, count(*) AS clicks
FROM numbered GROUP BY user_id, ad_id, burst
