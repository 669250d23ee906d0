-- One (word, 1) row per token of the stored lines.
SELECT unnest(CASE WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS word, CAST(1 AS BIGINT) AS frequency FROM line_store
