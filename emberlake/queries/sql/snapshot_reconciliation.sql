WITH merged AS (
    SELECT id, name, arg_max_null(value, logical_date) AS value
    FROM cell_history
    WHERE logical_date <= DATE '2025-06-08'
    GROUP BY ALL
), compared AS (
    SELECT id,
           CASE WHEN count(exported.id) = 0 THEN 'only_stored' WHEN count(merged.id) = 0 THEN 'only_export'
                ELSE 'changed' END AS status,
           string_agg(name, ',' ORDER BY name) FILTER (
               merged.value IS DISTINCT FROM exported.value AND name NOT IN ('point', 'data_loaded_at')
           ) AS differing,
           max(merged.value) FILTER (name = 'data_as_of')::TIMESTAMP AS stored_as_of,
           max(exported.value) FILTER (name = 'data_as_of')::TIMESTAMP AS export_as_of
    FROM merged FULL JOIN loaded_cells AS exported USING (id, name)
    GROUP BY id
)
SELECT id, status, if(status = 'changed', differing, NULL) AS changed_columns, stored_as_of, export_as_of
FROM compared
WHERE differing NOT NULL
