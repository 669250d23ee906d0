-- Tokens per word and 2-second window of sent_at; rows without sent_at left out.
WITH t AS (SELECT epoch_us(sent_at) // 2000000 * 2000000 AS ws, CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM line_feed WHERE sent_at IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 2000000) AS window_end, word,
       CAST(count(*) AS BIGINT) AS frequency
FROM (SELECT ws, unnest(w) AS word FROM t)
GROUP BY ws, word
