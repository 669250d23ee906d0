-- Per word: first and last arrival of a line holding it, tokens and distinct lines.
WITH lines AS (SELECT DISTINCT seq, arrived_at, text FROM line_feed),
tk AS (SELECT seq, arrived_at, unnest(CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM lines)
SELECT word, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       CAST(count(*) AS BIGINT) AS sightings, CAST(count(DISTINCT seq) AS BIGINT) AS lines
FROM tk GROUP BY word
