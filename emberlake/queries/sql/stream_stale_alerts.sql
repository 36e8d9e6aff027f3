SELECT record_id, logical_date, id, due.data_as_of,
       greatest(incidents.data_as_of, max(due.data_as_of) OVER (
           PARTITION BY id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )) AS newest_seen
FROM due LEFT JOIN incidents USING (id)
QUALIFY due.data_as_of < newest_seen
