WITH RECURSIVE points AS (
    SELECT TRY_CAST(regexp_extract_all(point, '-?[\d.]+') AS DECIMAL(30, 20)[]) AS xy
    FROM incidents
    WHERE regexp_replace(point, '-?\d+(\.\d+)?', '0', 'g')
        IN ('POINT (0 0)', '{"type":"Point","coordinates":[0,0]}')
), dense AS (
    SELECT floor(xy[1] * 200)::INT AS cell_x, floor(xy[2] * 200)::INT AS cell_y, count(*) AS incident_count
    FROM points
    WHERE abs(xy[1]) <= 180 AND abs(xy[2]) <= 90 AND (xy[1] != 0 OR xy[2] != 0)
    GROUP BY cell_x, cell_y
    QUALIFY 2 * incident_count * count(*) OVER () >= 3 * sum(incident_count) OVER ()
), reach (cell_x, cell_y, incident_count, x, y, found) AS (
    SELECT *, * FROM dense
    UNION
    SELECT reach.cell_x, reach.cell_y, reach.incident_count, dense.*
    FROM reach JOIN dense ON abs(dense.cell_x - x) <= 1 AND abs(dense.cell_y - y) <= 1
)
SELECT cell_x, cell_y, incident_count, min(x) AS hotspot_x, first(y ORDER BY x, y) AS hotspot_y,
       sum(found)::BIGINT AS hotspot_incidents
FROM reach
GROUP BY cell_x, cell_y, incident_count
