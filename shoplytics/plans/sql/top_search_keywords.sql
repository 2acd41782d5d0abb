-- The ten most searched keywords of each load date, ignoring case and padding.
WITH searches AS (
    SELECT date, lower(trim(search_keyword)) AS keyword FROM user_visit_action
    WHERE search_keyword IS NOT NULL AND trim(search_keyword) <> ''
), counted AS (
    SELECT date, keyword, CAST(count(*) AS BIGINT) AS searches FROM searches GROUP BY date, keyword
), ranked AS (
    SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY searches DESC, keyword) AS INTEGER) AS rank,
           keyword, searches
    FROM counted
)
SELECT * FROM ranked WHERE rank <= 10
