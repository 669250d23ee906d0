-- Stored-line words equal after lower-casing, with all their spellings.
WITH c AS (SELECT word, count(*) AS n FROM (SELECT unnest(CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM line_store) GROUP BY word)
SELECT lower(word) AS folded, list_sort(list(word)) AS spellings, CAST(count(*) AS INTEGER) AS spelling_count,
       CAST(sum(n) AS BIGINT) AS frequency
FROM c GROUP BY 1 HAVING count(*) >= 2
