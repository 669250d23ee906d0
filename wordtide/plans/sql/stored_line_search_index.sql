-- One row per word and stored line holding it, weighted by how rare the word is among all lines.
WITH t AS (SELECT id, CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM line_store),
held AS (SELECT word, id, CAST(count(*) AS BIGINT) AS frequency FROM (SELECT id, unnest(w) AS word FROM t) GROUP BY word, id)
SELECT word, id, frequency, frequency * ln(((SELECT count(*) FROM line_store) + 1) / (count(*) OVER (PARTITION BY word) + 1)) AS weight
FROM held
