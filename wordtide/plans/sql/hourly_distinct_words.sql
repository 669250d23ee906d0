-- Per arrival hour: distinct lines, NULL lines, tokens and distinct words.
WITH lines AS (SELECT DISTINCT seq, arrived_at, text FROM line_feed),
h AS (SELECT make_timestamp(epoch_us(arrived_at) // 3600000000 * 3600000000) AS hour_start, text FROM lines),
ls AS (SELECT hour_start, count(*) AS lines, count(*) FILTER (WHERE text IS NULL) AS null_lines FROM h GROUP BY hour_start),
tk AS (SELECT hour_start, unnest(CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM h),
ws AS (SELECT hour_start, count(*) AS tokens, count(DISTINCT word) AS distinct_words FROM tk GROUP BY hour_start)
SELECT ls.hour_start, CAST(lines AS BIGINT) AS lines, CAST(null_lines AS BIGINT) AS null_lines,
       CAST(coalesce(tokens, 0) AS BIGINT) AS tokens, CAST(coalesce(distinct_words, 0) AS BIGINT) AS distinct_words
FROM ls LEFT JOIN ws USING (hour_start)
