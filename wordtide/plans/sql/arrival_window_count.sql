-- Feed tokens per word and 3-second arrival window, lines exactly 'simple' skipped.
WITH t AS (SELECT epoch_us(arrived_at) // 3000000 * 3000000 AS ws, CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM line_feed WHERE text IS DISTINCT FROM 'simple')
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end, word, CAST(count(*) AS BIGINT) AS frequency
FROM (SELECT ws, unnest(w) AS word FROM t) GROUP BY ws, word
