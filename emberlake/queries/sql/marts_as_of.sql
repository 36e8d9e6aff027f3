WITH merged AS (
    SELECT {{summary_of_cells}}
    FROM (
        SELECT id, name, arg_max_null(value, logical_date) AS value
        FROM cell_history
        WHERE logical_date <= DATE '2025-06-08'
        GROUP BY ALL
    )
    GROUP BY id
), final_rows AS (
    SELECT * FROM merged LEFT JOIN calendar_days ON date = incident_date::DATE
)
{{three_marts}}
