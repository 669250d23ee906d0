-- Per arrival hour with tokens: words first seen in it and words seen by its end.
WITH tk AS (SELECT arrived_at, unnest(CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM line_feed),
hours AS (SELECT DISTINCT make_timestamp(epoch_us(arrived_at) // 3600000000 * 3600000000) AS hour_start FROM tk),
firsts AS (SELECT word, min(arrived_at) AS arrived_at FROM tk GROUP BY word),
nw AS (SELECT make_timestamp(epoch_us(arrived_at) // 3600000000 * 3600000000) AS hour_start, count(*) AS new_words FROM firsts GROUP BY 1)
SELECT hour_start, CAST(coalesce(new_words, 0) AS BIGINT) AS new_words,
       CAST(sum(coalesce(new_words, 0)) OVER (ORDER BY hour_start) AS BIGINT) AS seen_words
FROM hours LEFT JOIN nw USING (hour_start)
