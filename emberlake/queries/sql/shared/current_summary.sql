SELECT {{summary_of_cells}}
FROM (SELECT id, name, arg_max_null(value, logical_date) AS value FROM cell_history GROUP BY ALL)
GROUP BY id
