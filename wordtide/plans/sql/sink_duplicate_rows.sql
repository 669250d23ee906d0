-- (word, frequency) pairs held by more than one row of the result table.
SELECT word, frequency, CAST(count(*) AS BIGINT) AS copies, min(id) AS first_id, max(id) AS last_id,
       min(create_time) AS first_time, max(create_time) AS last_time
FROM count_sink GROUP BY word, frequency HAVING count(*) > 1
