SELECT *
FROM (
    SELECT stage, {{summary_of_cells}}
    FROM (
        SELECT stage, id, name, arg_max_null(value, logical_date) AS value
        FROM cell_history
        JOIN (
            VALUES ('start', DATE '0001-01-01'), ('first_load', DATE '2025-06-01'),
                   ('all_loads', DATE '9999-12-31')
        ) AS stages (stage, through) ON logical_date <= through
        GROUP BY ALL
    )
    GROUP BY stage, id
)
WHERE incident_date >= TIMESTAMP '2024-07-01' AND incident_date < TIMESTAMP '2024-10-01'
