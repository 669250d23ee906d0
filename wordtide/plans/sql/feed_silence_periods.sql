-- Gaps of more than ten minutes between consecutive distinct arrivals of a feed.
WITH a AS (SELECT DISTINCT feed_id, arrived_at FROM line_feed),
g AS (SELECT feed_id, lag(arrived_at) OVER (PARTITION BY feed_id ORDER BY arrived_at) AS silence_start, arrived_at AS silence_end FROM a)
SELECT feed_id, silence_start, silence_end, CAST((epoch_us(silence_end) - epoch_us(silence_start)) // 1000000 AS BIGINT) AS seconds
FROM g WHERE silence_start IS NOT NULL AND epoch_us(silence_end) - epoch_us(silence_start) > 600000000
