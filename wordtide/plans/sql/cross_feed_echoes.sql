-- Lines whose text another feed sent at most an hour before, with the first such line.
WITH lines AS (SELECT DISTINCT seq, feed_id, epoch_us(arrived_at) AS at, text FROM line_feed WHERE regexp_matches(text, '[^\x00-\x20]'))
SELECT e.seq, e.feed_id, first(s.seq ORDER BY s.at, s.seq) AS source_seq, first(s.feed_id ORDER BY s.at, s.seq) AS source_feed_id,
       CAST((e.at - min(s.at)) // 1000000 AS BIGINT) AS delay_seconds
FROM lines e JOIN lines s ON s.text = e.text AND s.feed_id <> e.feed_id AND s.at >= e.at - 3600000000 AND (s.at, s.seq) < (e.at, e.seq)
GROUP BY e.seq, e.feed_id, e.at
