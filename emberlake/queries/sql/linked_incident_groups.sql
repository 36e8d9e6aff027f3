WITH RECURSIVE links AS (
    SELECT a.id, b.id AS other FROM incidents AS a JOIN incidents AS b USING (incident_number)
    WHERE incident_number != ''
    UNION
    SELECT a.id, b.id FROM incidents AS a JOIN incidents AS b USING (call_number) WHERE call_number != ''
), reach (id, reached) AS (
    SELECT id, id FROM incidents
    UNION
    SELECT reach.id, other FROM reach JOIN links ON links.id = reached
)
SELECT id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY id
