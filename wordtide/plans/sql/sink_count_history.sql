-- Per word: periods in which the last written count stayed the same.
WITH last AS (SELECT word, create_time, arg_max(frequency, id) AS frequency FROM count_sink WHERE create_time IS NOT NULL GROUP BY word, create_time),
marked AS (SELECT *, lag(frequency) OVER w AS before, row_number() OVER w AS place FROM last WINDOW w AS (PARTITION BY word ORDER BY create_time))
SELECT word, create_time AS valid_from, lead(create_time) OVER (PARTITION BY word ORDER BY create_time) AS valid_to, frequency
FROM marked WHERE place = 1 OR before <> frequency
