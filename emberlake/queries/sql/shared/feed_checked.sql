SELECT record_id, logical_date, page_no, fetched_at, payload, id, incident_number, incident_date,
       data_as_of, (logical_date, page_no, record_id) AS arrival,
       CASE WHEN object IS NULL THEN 'unreadable' WHEN id IS NULL THEN 'missing_id'
            WHEN has_unknown THEN 'unknown_field' WHEN has_bad THEN 'bad_value' END AS fault,
       coalesce(data_as_of >= logical_date - 2, false) AS is_recent
FROM feed_objects
LEFT JOIN (
    SELECT record_id, max(value) FILTER (name = 'id') AS id,
           max(value) FILTER (name = 'incident_number') AS incident_number,
           max(value) FILTER (name = 'incident_date')::TIMESTAMP AS incident_date,
           max(value) FILTER (name = 'data_as_of')::TIMESTAMP AS data_as_of,
           bool_or(kind IS NULL) AS has_unknown, bool_or(text NOT NULL AND value IS NULL) AS has_bad
    FROM feed_cells
    GROUP BY record_id
) USING (record_id)
