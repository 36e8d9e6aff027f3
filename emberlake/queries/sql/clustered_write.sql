SELECT * FROM stored_summary WHERE year(incident_date) = 2024 AND quarter(incident_date) = 3
