-- Per UTC arrival day and word: tokens over distinct deliveries and distinct lines holding it.
WITH lines AS (SELECT DISTINCT seq, arrived_at, text FROM line_feed),
t AS (SELECT seq, CAST(make_timestamp(epoch_us(arrived_at) // 86400000000 * 86400000000) AS DATE) AS day, CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM lines)
SELECT day, word, CAST(count(*) AS BIGINT) AS frequency, CAST(count(DISTINCT seq) AS BIGINT) AS lines
FROM (SELECT seq, day, unnest(w) AS word FROM t)
GROUP BY day, word
