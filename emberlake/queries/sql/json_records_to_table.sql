SELECT record_id, logical_date,
       max(text) FILTER (name = 'id') AS id,
       max(text) FILTER (name = 'address') AS address,
       max(text) FILTER (name = 'incident_date') AS incident_date,
       max(text) FILTER (name = 'battalion') AS battalion,
       max(text) FILTER (name = 'number_of_alarms') AS number_of_alarms,
       max(text) FILTER (name = 'neighborhood_district') AS neighborhood_district,
       max(text) FILTER (name = 'point') AS point,
       max(text) FILTER (name = 'data_as_of') AS data_as_of,
       coalesce(string_agg(name || '=' || text, '|' ORDER BY name) FILTER (kind NOT NULL AND name NOT IN (
           'id', 'address', 'incident_date', 'battalion', 'number_of_alarms', 'neighborhood_district',
           'point', 'data_as_of')), '') AS other_values,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (kind IS NULL), '') AS other_keys
FROM feed_objects LEFT JOIN feed_cells USING (record_id, logical_date)
WHERE object NOT NULL
GROUP BY record_id, logical_date
