-- Tokens per feed and word over distinct deliveries, with the word's share of the feed's tokens.
WITH lines AS (SELECT DISTINCT seq, feed_id, text FROM line_feed),
t AS (SELECT feed_id, CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM lines),
c AS (SELECT feed_id, word, CAST(count(*) AS BIGINT) AS frequency
      FROM (SELECT feed_id, unnest(w) AS word FROM t) GROUP BY feed_id, word)
SELECT feed_id, word, frequency, frequency / sum(frequency) OVER (PARTITION BY feed_id) AS share
FROM c
