SELECT id, incident_date::DATE AS incident_day FROM incidents
