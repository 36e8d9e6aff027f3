SELECT id, incident_date::DATE AS incident_day, strftime(incident_date, '%b') AS month_name,
       monthname(incident_date) AS month_full_name
FROM incidents
