-- Words whose latest stored count differs from a fresh count of the stored lines.
WITH latest AS (SELECT word, frequency, create_time, id FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY create_time IS NULL, create_time DESC, id DESC) AS r FROM count_sink)
  WHERE r = 1),
counted AS (SELECT word, count(*) AS n FROM (SELECT unnest(CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM line_store) GROUP BY word)
SELECT coalesce(l.word, c.word) AS word, CAST(l.frequency AS BIGINT) AS stored_frequency, CAST(c.n AS BIGINT) AS counted_frequency
FROM latest l FULL OUTER JOIN counted c ON l.word = c.word
WHERE l.frequency IS DISTINCT FROM c.n
