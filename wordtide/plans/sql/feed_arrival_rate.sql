-- Per feed and arrival minute: distinct lines, copies, NULL and blank lines, with the host.
WITH d AS (SELECT feed_id, make_timestamp(epoch_us(arrived_at) // 60000000 * 60000000) AS minute_start, seq,
                  any_value(text) AS text, count(*) AS deliveries
           FROM line_feed GROUP BY 1, 2, 3),
r AS (SELECT feed_id, minute_start, count(*) AS lines, sum(deliveries - 1) AS copies,
             count(*) FILTER (WHERE text IS NULL) AS null_lines,
             count(*) FILTER (WHERE text IS NOT NULL AND NOT regexp_matches(text, '[^\x00-\x20]')) AS blank_lines
      FROM d GROUP BY 1, 2)
SELECT r.feed_id, minute_start, f.host, CAST(lines AS BIGINT) AS lines, CAST(copies AS BIGINT) AS copies,
       CAST(null_lines AS BIGINT) AS null_lines, CAST(blank_lines AS BIGINT) AS blank_lines
FROM r LEFT JOIN feeds f ON f.feed_id = r.feed_id
