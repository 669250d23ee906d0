-- Texts held under two or more ids.
SELECT text, CAST(count(*) AS BIGINT) AS copies, min(id) AS first_id, max(id) AS last_id
FROM line_store GROUP BY text HAVING count(*) >= 2
