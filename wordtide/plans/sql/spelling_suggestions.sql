-- Feed words of letters with a word one slip away that is at least 100 times as frequent.
WITH lines AS (SELECT DISTINCT seq, text FROM line_feed),
t AS (SELECT unnest(string_split_regex(text, '[ \t\n\x0B\f\r]')) AS word FROM lines),
f AS (SELECT word, count(*) AS n FROM t WHERE regexp_full_match(word, '[\p{L}\p{M}]{4,}') GROUP BY word),
near AS (
  SELECT w.word, w.n AS frequency, c.word AS suggestion, c.n AS suggestion_frequency
  FROM f w JOIN f c ON c.n >= 100 * w.n AND abs(length(c.word) - length(w.word)) <= 1
  WHERE len(list_filter(range(0, length(w.word) + 1), lambda i: substring(w.word, 1, i) = substring(c.word, 1, i) AND (
    substring(w.word, i + 2) = substring(c.word, i + 2) OR substring(w.word, i + 2) = substring(c.word, i + 1) OR substring(w.word, i + 1) = substring(c.word, i + 2)
    OR (substring(w.word, i + 1, 1) = substring(c.word, i + 2, 1) AND substring(w.word, i + 2, 1) = substring(c.word, i + 1, 1) AND substring(w.word, i + 3) = substring(c.word, i + 3))))) > 0)
SELECT word, frequency, first(suggestion ORDER BY suggestion_frequency DESC, suggestion) AS suggestion, max(suggestion_frequency) AS suggestion_frequency
FROM near GROUP BY word, frequency
