-- One row per record and key; `kind` is null for a key that is no column.
SELECT record_id, logical_date, name, kind, text, {{typed_value}} AS value
FROM (
    SELECT record_id, logical_date, field.key AS name, field.value ->> '$' AS text
    FROM feed_objects, json_each(object) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY record_id, field.key)
)
LEFT JOIN incident_columns USING (name)
