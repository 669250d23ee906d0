-- Per read and word whose count changed since the previous read.
WITH s AS (SELECT DISTINCT ON (snapshot_id) snapshot_id, taken_at, texts FROM snapshots),
p AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY taken_at, snapshot_id) AS prev_id FROM s),
c AS (SELECT snapshot_id, word, count(*) AS n FROM (
        SELECT snapshot_id, unnest(CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM (SELECT snapshot_id, unnest(texts) AS text FROM s)) GROUP BY 1, 2),
cur AS (SELECT p.snapshot_id, c.word, c.n FROM p JOIN c ON c.snapshot_id = p.snapshot_id),
prev AS (SELECT p.snapshot_id, c.word, c.n FROM p JOIN c ON c.snapshot_id = p.prev_id),
j AS (SELECT coalesce(cur.snapshot_id, prev.snapshot_id) AS snapshot_id, coalesce(cur.word, prev.word) AS word,
             CAST(coalesce(cur.n, 0) AS BIGINT) AS frequency, CAST(coalesce(prev.n, 0) AS BIGINT) AS previous_frequency
      FROM cur FULL OUTER JOIN prev ON cur.snapshot_id = prev.snapshot_id AND cur.word = prev.word)
SELECT snapshot_id, word, frequency, previous_frequency, frequency - previous_frequency AS delta FROM j
WHERE frequency <> previous_frequency
