-- Per 2-second window of the read time and word over all lines of all reads.
WITH l AS (SELECT epoch_us(taken_at) // 2000000 * 2000000 AS ws, unnest(texts) AS text FROM snapshots),
t AS (SELECT ws, unnest(CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM l)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 2000000) AS window_end, word,
       CAST(count(*) AS BIGINT) AS frequency
FROM t GROUP BY ws, word
