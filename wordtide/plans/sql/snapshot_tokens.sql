-- One row per token of every read, with the line's index in the read.
WITH l AS (SELECT snapshot_id, taken_at, unnest(texts) AS text, unnest(generate_series(0, len(texts) - 1)) AS line_no FROM snapshots),
t AS (SELECT snapshot_id, taken_at, line_no, CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM l)
SELECT snapshot_id, taken_at, CAST(line_no AS INTEGER) AS line_no, CAST(unnest(generate_series(0, len(w) - 1)) AS INTEGER) AS pos, unnest(w) AS word FROM t
