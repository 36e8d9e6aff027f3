SELECT text AS id, count(*) AS n_records
FROM export_text
WHERE name = 'id' AND text NOT NULL
GROUP BY text
HAVING count(*) > 1
