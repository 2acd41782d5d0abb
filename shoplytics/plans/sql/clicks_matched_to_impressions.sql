-- Every click with the impressions of its ad and area in its minute and the ten before.
WITH clicks AS (
    SELECT record_id, CAST(epoch_ms(CAST(split_part(value, ',', 1) AS BIGINT)) AS TIMESTAMPTZ) AS click_ts,
           split_part(value, ',', 2) AS area, split_part(value, ',', 5) AS ad_id
    FROM ads_log WHERE regexp_matches(value, '^[+-]?[0-9]+(,[^,]*){4}')
)
SELECT c.record_id, c.click_ts, c.area, c.ad_id, CAST(coalesce(sum(i.impressions), 0) AS BIGINT) AS impressions,
       max(i.minute) FILTER (i.impressions > 0) AS last_shown
FROM clicks c LEFT JOIN ad_impressions i ON i.area = c.area AND i.ad_id = c.ad_id
    AND i.minute BETWEEN date_trunc('minute', c.click_ts) - INTERVAL 10 MINUTE AND date_trunc('minute', c.click_ts)
GROUP BY ALL
