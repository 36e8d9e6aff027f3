WITH counted AS (
    SELECT logical_date, name AS field_name, name IN (SELECT name FROM incident_columns) AS is_known,
           count(record_id) AS with_key, count(text) AS with_value
    FROM (SELECT DISTINCT logical_date FROM feed_records)
    CROSS JOIN (SELECT name FROM incident_columns UNION SELECT name FROM feed_cells)
    LEFT JOIN feed_cells USING (logical_date, name)
    GROUP BY logical_date, name
)
SELECT *,
       CASE sign(with_key) - sign(lag(with_key) OVER (PARTITION BY field_name ORDER BY logical_date))
           WHEN 1 THEN 'appeared' WHEN -1 THEN 'vanished' ELSE 'none' END AS drift
FROM counted
