-- One row per delivery number with its UTC arrival date.
SELECT DISTINCT seq, feed_id, arrived_at, sent_at, text,
       CAST(make_timestamp(epoch_us(arrived_at) // 86400000000 * 86400000000) AS DATE) AS arrival_date
FROM line_feed
