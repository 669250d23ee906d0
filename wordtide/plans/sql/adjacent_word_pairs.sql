-- Occurrences of each ordered pair of neighbouring words within a stored line.
WITH t AS (SELECT id, CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w FROM line_store),
tk AS (SELECT id, unnest(generate_series(1, len(w))) AS p, unnest(w) AS word FROM t)
SELECT a.word AS first_word, b.word AS second_word, CAST(count(*) AS BIGINT) AS frequency
FROM tk a JOIN tk b ON a.id = b.id AND b.p = a.p + 1
GROUP BY 1, 2
