-- The ten most frequent words of each arrival hour over distinct deliveries, counted exactly.
WITH lines AS (SELECT DISTINCT seq, arrived_at, text FROM line_feed),
t AS (SELECT make_timestamp(epoch_us(arrived_at) // 3600000000 * 3600000000) AS hour_start, CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM lines),
c AS (SELECT hour_start, word, CAST(count(*) AS BIGINT) AS frequency
      FROM (SELECT hour_start, unnest(w) AS word FROM t) GROUP BY hour_start, word)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, word, frequency AS estimated_frequency FROM (
  SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY frequency DESC, word ASC) AS rank, word, frequency FROM c)
WHERE rank <= 10
