SELECT incident_number, id, exposure_number, incident_date, address, primary_situation
FROM (
    SELECT DISTINCT incident_number FROM feed_checked
    WHERE logical_date = DATE '2025-06-13' AND fault IS NULL AND incident_number NOT NULL
)
LEFT JOIN incidents USING (incident_number)
