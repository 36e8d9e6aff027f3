-- The main columns of one id, and all its other values, from its (name, value) cells.
id,
max(value) FILTER (name = 'incident_date')::TIMESTAMP AS incident_date,
max(value) FILTER (name = 'alarm_dttm')::TIMESTAMP AS alarm_dttm,
max(value) FILTER (name = 'arrival_dttm')::TIMESTAMP AS arrival_dttm,
max(value) FILTER (name = 'close_dttm')::TIMESTAMP AS close_dttm,
max(value) FILTER (name = 'battalion') AS battalion,
max(value) FILTER (name = 'estimated_property_loss')::DECIMAL(38, 9) AS estimated_property_loss,
max(value) FILTER (name = 'supervisor_district') AS supervisor_district,
max(value) FILTER (name = 'neighborhood_district') AS neighborhood_district,
max(value) FILTER (name = 'data_as_of')::TIMESTAMP AS data_as_of,
max(value) FILTER (name = 'data_loaded_at')::TIMESTAMP AS data_loaded_at,
coalesce(string_agg(name || '=' || value, '|' ORDER BY name) FILTER (name NOT IN (
    'id', 'incident_date', 'alarm_dttm', 'arrival_dttm', 'close_dttm', 'battalion',
    'estimated_property_loss', 'supervisor_district', 'neighborhood_district', 'data_as_of',
    'data_loaded_at')), '') AS other_values
