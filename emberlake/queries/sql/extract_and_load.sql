WITH changed AS (
    SELECT id, name, value
    FROM loaded_cells
    WHERE row_id IN (SELECT row_id FROM export_rows WHERE data_as_of >= TIMESTAMP '2025-05-31')
), written AS (
    SELECT * FROM changed QUALIFY count(value) OVER (PARTITION BY name) > 0
)
SELECT {{summary_of_cells}}
FROM (
    SELECT * FROM written
    UNION ALL
    SELECT * FROM stored_cells ANTI JOIN written USING (id, name)
)
GROUP BY id
