-- Messages that do not parse, with the reason.
WITH fields AS (
    SELECT record_id, arrival_ts, value, string_split(value, ',') AS f FROM ads_log
), judged AS (
    SELECT record_id, arrival_ts, value,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN len(f) < 5 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL
                     OR TRY_CAST(f[1] AS BIGINT) NOT BETWEEN -9223372036854775 AND 9223372036854775
                     THEN 'bad_timestamp' END AS reason
    FROM fields
)
SELECT * FROM judged WHERE reason IS NOT NULL
