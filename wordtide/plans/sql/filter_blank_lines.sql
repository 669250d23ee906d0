-- Feed rows with a character above U+0020.
SELECT * FROM line_feed WHERE regexp_matches(text, '[^\x00-\x20]')
