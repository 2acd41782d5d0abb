-- Occurrences of every whitespace-separated word.
WITH tokens AS (
    SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f\x0B]+')) AS word FROM text_lines
)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens WHERE word <> '' GROUP BY word
