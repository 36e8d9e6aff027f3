SELECT (row_number() OVER by_id - 1) // 1000 AS page_no,
       ((row_number() OVER by_id - 1) % 1000)::INT AS pos, id, incident_number, data_as_of
FROM incidents
WHERE data_as_of >= TIMESTAMP '2023-06-02'
WINDOW by_id AS (ORDER BY id)
