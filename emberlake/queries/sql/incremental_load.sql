SELECT {{summary_of_cells}}
FROM (
    SELECT id, name, arg_max_null(value, logical_date) AS value
    FROM cell_history
    WHERE logical_date IN (DATE '0001-01-01', DATE '2025-06-01')
    GROUP BY ALL
)
GROUP BY id
