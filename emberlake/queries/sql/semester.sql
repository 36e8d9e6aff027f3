SELECT id, incident_date::DATE AS incident_day, 1 + (month(incident_date) > 6)::INT AS semester
FROM incidents
