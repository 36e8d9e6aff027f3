-- One row per pulled record and key.
SELECT page_id, pos, field.key AS name, field.value ->> '$' AS text
FROM page_objects, json_each(object) AS field
QUALIFY field.id = max(field.id) OVER (PARTITION BY page_id, pos, field.key)
