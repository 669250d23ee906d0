-- Tokens per word over the line feed, one row per delivery number.
WITH lines AS (SELECT DISTINCT seq, text FROM line_feed),
t AS (SELECT CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM lines)
SELECT word, CAST(count(*) AS BIGINT) AS frequency
FROM (SELECT unnest(w) AS word FROM t)
GROUP BY word
