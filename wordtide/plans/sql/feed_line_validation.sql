-- Per feed: distinct lines in each class and the number of extra copies.
WITH d AS (SELECT feed_id, seq, any_value(text) AS text, count(*) AS deliveries FROM line_feed GROUP BY feed_id, seq),
c AS (SELECT feed_id, deliveries, CASE WHEN text IS NULL THEN 'null_text'
         WHEN NOT regexp_matches(text, '[^\x00-\x20]') THEN 'blank'
         WHEN text = 'simple' THEN 'excluded'
         WHEN length(text) > 1024 THEN 'too_long' ELSE 'kept' END AS reason FROM d)
SELECT feed_id,
  CAST(count(*) FILTER (WHERE reason = 'null_text') AS BIGINT) AS null_text,
  CAST(count(*) FILTER (WHERE reason = 'blank') AS BIGINT) AS blank,
  CAST(count(*) FILTER (WHERE reason = 'excluded') AS BIGINT) AS excluded,
  CAST(count(*) FILTER (WHERE reason = 'too_long') AS BIGINT) AS too_long,
  CAST(count(*) FILTER (WHERE reason = 'kept') AS BIGINT) AS kept,
  CAST(sum(deliveries - 1) AS BIGINT) AS copies
FROM c GROUP BY feed_id
