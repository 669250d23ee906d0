-- The latest written row per word of the result table.
WITH latest AS (SELECT word, frequency, create_time, id FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY create_time IS NULL, create_time DESC, id DESC) AS r FROM count_sink)
  WHERE r = 1)
SELECT word, frequency, create_time, id FROM latest
