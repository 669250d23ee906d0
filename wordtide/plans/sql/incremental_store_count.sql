-- Tokens per word over every stored line, whatever the split into runs.
SELECT word, CAST(count(*) AS BIGINT) AS frequency
FROM (SELECT unnest(CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word FROM line_store)
GROUP BY word
