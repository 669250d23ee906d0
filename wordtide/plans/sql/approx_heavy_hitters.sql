-- Words with at least 0.5% of all tokens over distinct deliveries, with exact counts.
WITH lines AS (SELECT DISTINCT seq, text FROM line_feed),
c AS (SELECT word, count(*) AS n FROM (SELECT unnest(CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM lines) GROUP BY word)
SELECT word, CAST(n AS BIGINT) AS estimated_frequency FROM c WHERE n >= 0.005 * (SELECT sum(n) FROM c)
