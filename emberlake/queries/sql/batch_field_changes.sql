SELECT logical_date, id, name AS column_name,
       lag(value) OVER (PARTITION BY id, name ORDER BY logical_date) AS old_value, value AS new_value
FROM cell_history
QUALIFY old_value IS DISTINCT FROM new_value
    AND logical_date > min(logical_date) OVER (PARTITION BY id)
    AND name NOT IN ('point', 'data_as_of', 'data_loaded_at')
