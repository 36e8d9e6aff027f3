SELECT row_id, id,
       max(value) FILTER (name = 'incident_date')::TIMESTAMP AS incident_date,
       max(value) FILTER (name = 'alarm_dttm')::TIMESTAMP AS alarm_dttm,
       max(value) FILTER (name = 'arrival_dttm')::TIMESTAMP AS arrival_dttm,
       max(value) FILTER (name = 'close_dttm')::TIMESTAMP AS close_dttm,
       max(value) FILTER (name = 'battalion') AS battalion,
       max(value) FILTER (name = 'estimated_property_loss')::DECIMAL(38, 9) AS estimated_property_loss,
       data_as_of,
       max(value) FILTER (name = 'data_loaded_at')::TIMESTAMP AS data_loaded_at,
       coalesce(string_agg(name || '=' || value, '|' ORDER BY name) FILTER (name NOT IN (
           'id', 'incident_date', 'alarm_dttm', 'arrival_dttm', 'close_dttm', 'battalion',
           'estimated_property_loss', 'data_as_of', 'data_loaded_at')), '') AS other_values,
       bad_columns
FROM export_rows JOIN export_cells USING (row_id)
GROUP BY row_id, id, data_as_of, bad_columns
