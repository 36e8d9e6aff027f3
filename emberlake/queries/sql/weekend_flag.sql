SELECT id, incident_date::DATE AS incident_day, isodow(incident_date) >= 6 AS is_weekend
FROM incidents
