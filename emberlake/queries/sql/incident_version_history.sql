WITH states AS (
    SELECT as_of, {{summary_of_cells}}
    FROM (
        SELECT id, as_of, name, arg_max_null(value, logical_date) AS value
        FROM (SELECT DISTINCT id, logical_date AS as_of FROM cell_history)
        JOIN cell_history USING (id)
        WHERE logical_date <= as_of
        GROUP BY ALL
    )
    GROUP BY as_of, id
), changed AS (
    SELECT *, (incident_date, battalion, neighborhood_district, supervisor_district) AS tracked
    FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY as_of)
)
SELECT id, row_number() OVER versions::INT AS version_no, incident_date, battalion,
       neighborhood_district, supervisor_district, nullif(as_of, DATE '0001-01-01') AS valid_from,
       lead(as_of) OVER versions AS valid_to
FROM changed
WINDOW versions AS (PARTITION BY id ORDER BY as_of)
