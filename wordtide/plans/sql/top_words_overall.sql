-- The 100 most frequent words over distinct deliveries; ties to the smaller word.
WITH lines AS (SELECT DISTINCT seq, text FROM line_feed),
t AS (SELECT CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM lines),
c AS (SELECT word, CAST(count(*) AS BIGINT) AS frequency FROM (SELECT unnest(w) AS word FROM t) GROUP BY word)
SELECT CAST(rank AS INTEGER) AS rank, word, frequency FROM (
  SELECT row_number() OVER (ORDER BY frequency DESC, word ASC) AS rank, word, frequency FROM c)
WHERE rank <= 100
