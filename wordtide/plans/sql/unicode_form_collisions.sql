-- Words equal after NFC composition but distinct as stored, with their forms.
WITH lines AS (SELECT DISTINCT seq, text FROM line_feed),
c AS (SELECT word, count(*) AS n FROM (SELECT unnest(CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM lines) GROUP BY word)
SELECT nfc_normalize(word) AS composed, list_sort(list(word)) AS forms, CAST(sum(n) AS BIGINT) AS frequency
FROM c GROUP BY 1 HAVING count(*) >= 2
