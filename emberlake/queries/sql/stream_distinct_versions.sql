SELECT id, data_as_of, record_id, logical_date, incident_date
FROM due
QUALIFY row_number() OVER (PARTITION BY id, data_as_of ORDER BY arrival) = 1
