SELECT text AS id, if(text IS NULL, 'missing', 'duplicate') AS reason, count(*) AS n_records
FROM export_text
WHERE name = 'id'
GROUP BY text
HAVING text IS NULL OR count(*) > 1
