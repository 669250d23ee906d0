-- Per arrival day: lines, copies, lost lines, tokens, distinct and new words, and the most frequent word.
WITH r AS (SELECT seq, text, CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS day FROM line_feed),
l AS (SELECT day, seq, text, count(*) - 1 AS copies FROM r GROUP BY ALL),
t AS (SELECT day, unnest(CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM l),
c AS (SELECT day, word, count(*) AS n, min(day) OVER (PARTITION BY word) AS first_day FROM t GROUP BY day, word),
w AS (SELECT day, sum(n) AS tokens, count(*) AS distinct_words, count(*) FILTER (day = first_day) AS new_words, first(word ORDER BY n DESC, word) AS top_word FROM c GROUP BY day),
d AS (SELECT day, count(*) AS lines, sum(copies) AS copies, count(*) FILTER (text IS NULL) AS lost_lines FROM l GROUP BY day)
SELECT day, lines, CAST(copies AS BIGINT) AS copies, lost_lines, CAST(coalesce(tokens, 0) AS BIGINT) AS tokens,
       coalesce(distinct_words, 0) AS distinct_words, coalesce(new_words, 0) AS new_words, top_word
FROM d LEFT JOIN w USING (day)
