-- Per feed, tokens holding U+00A0, U+3000 or a character at most U+001F.
WITH lines AS (SELECT DISTINCT seq, feed_id, text FROM line_feed),
tk AS (SELECT feed_id, unnest(CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM lines)
SELECT feed_id, word, CAST(count(*) AS BIGINT) AS frequency
FROM tk WHERE regexp_matches(word, '[\x{00A0}\x{3000}\x00-\x1F]')
GROUP BY feed_id, word
