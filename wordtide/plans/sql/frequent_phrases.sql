-- Phrases of two or more words on at least five lines, unless a longer one on as many lines holds them.
WITH t AS (SELECT id, list_filter(string_split_regex(text, '[ \t\n\x0B\f\r]'), lambda x: x <> '') AS w FROM line_store),
starts AS (SELECT id, w, unnest(range(1, len(w))) AS a FROM t),
spans AS (SELECT id, w, a, unnest(range(a + 1, len(w) + 1)) AS b FROM starts),
p AS (SELECT array_to_string(w[a:b], ' ') AS phrase, CAST(any_value(b - a + 1) AS INTEGER) AS words, count(DISTINCT id) AS lines FROM spans GROUP BY 1 HAVING count(DISTINCT id) >= 5)
SELECT phrase, words, lines FROM p
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.lines = p.lines AND q.words > p.words AND contains(' ' || q.phrase || ' ', ' ' || p.phrase || ' '))
