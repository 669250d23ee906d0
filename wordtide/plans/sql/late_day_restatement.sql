-- Per sender day and word: tokens received before the day closed and tokens received by now, where they differ.
WITH lines AS (SELECT DISTINCT seq, epoch_us(sent_at) // 86400000000 AS day, epoch_us(arrived_at) // 86400000000 AS arrived, text FROM line_feed WHERE sent_at IS NOT NULL),
t AS (SELECT day, arrived, CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM lines)
SELECT CAST(make_timestamp(day * 86400000000) AS DATE) AS day, word,
       CAST(count(*) FILTER (arrived <= day) AS BIGINT) AS published_frequency, CAST(count(*) AS BIGINT) AS restated_frequency
FROM (SELECT day, arrived, unnest(w) AS word FROM t)
GROUP BY ALL HAVING count(*) FILTER (arrived > day) > 0
