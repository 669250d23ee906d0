-- Hour and word with at least 50 tokens and at least three times the hour before.
WITH lines AS (SELECT DISTINCT seq, arrived_at, text FROM line_feed),
t AS (SELECT make_timestamp(epoch_us(arrived_at) // 3600000000 * 3600000000) AS hour_start, CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM lines),
c AS (SELECT hour_start, word, CAST(count(*) AS BIGINT) AS frequency
      FROM (SELECT hour_start, unnest(w) AS word FROM t) GROUP BY hour_start, word)
SELECT c.hour_start, c.word, c.frequency, CAST(coalesce(p.frequency, 0) AS BIGINT) AS previous_frequency
FROM c LEFT JOIN c AS p ON p.word = c.word AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
WHERE c.frequency >= 50 AND c.frequency >= 3 * coalesce(p.frequency, 0)
