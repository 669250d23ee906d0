-- Per feed and UTC arrival day: distinct lines by event-time lag band and the largest lag.
WITH d AS (SELECT DISTINCT seq, feed_id, arrived_at, sent_at FROM line_feed),
l AS (SELECT feed_id, CAST(make_timestamp(epoch_us(arrived_at) // 86400000000 * 86400000000) AS DATE) AS day,
             epoch_us(arrived_at) - epoch_us(sent_at) AS lag FROM d)
SELECT feed_id, day,
  CAST(count(*) FILTER (WHERE lag IS NULL) AS BIGINT) AS no_time,
  CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS ahead,
  CAST(count(*) FILTER (WHERE lag >= 0 AND lag < 1000000) AS BIGINT) AS under_1s,
  CAST(count(*) FILTER (WHERE lag >= 1000000 AND lag < 5000000) AS BIGINT) AS s1_to_5,
  CAST(count(*) FILTER (WHERE lag >= 5000000 AND lag < 60000000) AS BIGINT) AS s5_to_60,
  CAST(count(*) FILTER (WHERE lag >= 60000000 AND lag < 600000000) AS BIGINT) AS m1_to_10,
  CAST(count(*) FILTER (WHERE lag >= 600000000) AS BIGINT) AS over_10m,
  max(lag) / 1000000.0 AS max_lag_seconds
FROM l GROUP BY feed_id, day
