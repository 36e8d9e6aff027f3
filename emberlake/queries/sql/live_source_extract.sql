WITH matching AS (
    SELECT id, incident_number, data_as_of,
           coalesce(data_loaded_at < TIMESTAMP '2025-05-30', true) AS beforehand
    FROM incidents
    WHERE data_as_of >= TIMESTAMP '2023-06-02'
), first_page AS (
    SELECT *, row_number() OVER (ORDER BY id) - 1 AS place
    FROM matching WHERE beforehand QUALIFY place < 1000
), later_pages AS (
    SELECT *, row_number() OVER (ORDER BY id) - 1 AS place
    FROM matching QUALIFY place >= 1000 AND (SELECT count(*) FROM first_page) = 1000
)
SELECT id, max(place) // 1000 AS page_no, (max(place) % 1000)::INT AS pos, count(*) AS copies,
       incident_number, data_as_of
FROM (FROM first_page UNION ALL FROM later_pages)
GROUP BY id, incident_number, data_as_of
