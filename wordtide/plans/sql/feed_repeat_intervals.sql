-- Every repeat of a word on the feed by arrival time, with the printed line.
WITH lines AS (SELECT seq, feed_id, arrived_at, text FROM line_feed WHERE regexp_matches(text, '[^\x00-\x20]')),
tk AS (SELECT seq, feed_id, arrived_at, unnest(w) AS word, CAST(unnest(generate_series(0, len(w) - 1)) AS INTEGER) AS pos
       FROM (SELECT seq, feed_id, arrived_at, CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM lines)),
g AS (SELECT seq, feed_id, pos, word, epoch_us(arrived_at) // 1000 AS ms,
             lag(epoch_us(arrived_at) // 1000) OVER (PARTITION BY word ORDER BY arrived_at, seq, pos) AS prev_ms FROM tk)
SELECT seq, pos, word, CAST((ms - prev_ms) // 1000 AS BIGINT) AS gap_seconds,
       '(' || word || ',' || CAST((ms - prev_ms) // 1000 AS BIGINT) || ')' AS line
FROM g WHERE prev_ms IS NOT NULL
