-- The 66 columns, each a 'text', a 'number' or a 'time'.
SELECT column_name AS name,
       CASE WHEN column_type LIKE 'DECIMAL%' THEN 'number'
            WHEN column_type LIKE 'TIMESTAMP%' THEN 'time' ELSE 'text' END AS kind
FROM (DESCRIBE incidents)
