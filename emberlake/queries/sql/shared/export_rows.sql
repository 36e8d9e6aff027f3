-- Each export row's id and bad columns, and the row that a load keeps for that id.
SELECT *, max(row_id) FILTER (bad_columns = '' AND id IS NOT NULL) OVER (PARTITION BY id) AS kept_row_id
FROM (
    SELECT row_id, max(value) FILTER (name = 'id') AS id,
           max(value) FILTER (name = 'data_as_of')::TIMESTAMP AS data_as_of,
           coalesce(string_agg(name, ',' ORDER BY name) FILTER (text NOT NULL AND value IS NULL), '')
               AS bad_columns
    FROM export_cells
    GROUP BY row_id
)
