-- Feed rows whose text is not exactly 'simple'.
SELECT * FROM line_feed WHERE text IS DISTINCT FROM 'simple'
