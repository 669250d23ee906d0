-- Each repeat of a word in sender event time over distinct deliveries with sent_at.
WITH d AS (SELECT DISTINCT seq, sent_at, text FROM line_feed WHERE sent_at IS NOT NULL),
lines AS (SELECT seq, sent_at, text FROM d WHERE regexp_matches(text, '[^\x00-\x20]')),
tk AS (SELECT seq, sent_at, unnest(w) AS word, CAST(unnest(generate_series(0, len(w) - 1)) AS INTEGER) AS pos
       FROM (SELECT seq, sent_at, CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM lines)),
g AS (SELECT seq, pos, word, sent_at, epoch_us(sent_at) // 1000 AS ms,
             lag(epoch_us(sent_at) // 1000) OVER (PARTITION BY word ORDER BY sent_at, seq, pos) AS prev_ms FROM tk)
SELECT seq, pos, word, sent_at, CAST((ms - prev_ms) // 1000 AS BIGINT) AS gap_seconds FROM g WHERE prev_ms IS NOT NULL
