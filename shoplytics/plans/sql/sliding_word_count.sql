-- Words per 12-second window sliding by 4 seconds.
WITH tokens AS (
    SELECT ts, unnest(regexp_split_to_array(line, '[^A-Za-z0-9_]+')) AS word FROM text_lines
), words AS (
    SELECT CAST(floor(epoch_ms(ts) / 4000) AS BIGINT) * 4000 AS last_start, word FROM tokens WHERE word <> ''
), windows AS (
    SELECT last_start - k * 4000 AS start_ms, word FROM words, (VALUES (0), (1), (2)) AS shifts(k)
)
SELECT timezone('UTC', epoch_ms(start_ms)) AS window_start, timezone('UTC', epoch_ms(start_ms + 12000)) AS window_end,
       word, CAST(count(*) AS BIGINT) AS count
FROM windows GROUP BY start_ms, word
