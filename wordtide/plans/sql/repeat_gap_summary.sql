-- Per repeated word: number of arrival-time gaps and their minimum, maximum and mean.
WITH lines AS (SELECT seq, arrived_at, text FROM line_feed WHERE regexp_matches(text, '[^\x00-\x20]')),
tk AS (SELECT seq, arrived_at, unnest(w) AS word, CAST(unnest(generate_series(0, len(w) - 1)) AS INTEGER) AS pos
       FROM (SELECT seq, arrived_at, CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM lines)),
g AS (SELECT seq, pos, word, arrived_at, epoch_us(arrived_at) // 1000 AS ms,
             lag(epoch_us(arrived_at) // 1000) OVER (PARTITION BY word ORDER BY arrived_at, seq, pos) AS prev_ms FROM tk)
SELECT word, CAST(count(*) AS BIGINT) AS repeats, CAST(min((ms - prev_ms) // 1000) AS BIGINT) AS min_gap,
       CAST(max((ms - prev_ms) // 1000) AS BIGINT) AS max_gap, avg((ms - prev_ms) // 1000) AS mean_gap
FROM g WHERE prev_ms IS NOT NULL GROUP BY word
