-- Each ad's busiest hour; the earliest of several begins right before or ends right after some click's pane.
WITH clicks AS (
    SELECT split_part(value, ',', 5) AS ad_id, CAST(floor(CAST(split_part(value, ',', 1) AS BIGINT) / 6000) AS BIGINT) AS pane
    FROM ads_log WHERE regexp_matches(value, '^[+-]?[0-9]+(,[^,]*){4}')
), panes AS (
    SELECT ad_id, pane, count(*) AS n FROM clicks GROUP BY ALL
), hours AS (
    SELECT ad_id, pane, sum(n) OVER (PARTITION BY ad_id ORDER BY pane RANGE BETWEEN 599 PRECEDING AND CURRENT ROW) AS in_hour, sum(n) OVER (PARTITION BY ad_id) AS clicks
    FROM panes
)
SELECT ad_id, CAST(max(in_hour) AS BIGINT) AS peak_clicks, to_timestamp((arg_max(pane, (in_hour, -pane)) + 1) * 6) AS hour_end, CAST(max(clicks) AS BIGINT) AS clicks
FROM hours GROUP BY ad_id
