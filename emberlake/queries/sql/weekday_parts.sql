SELECT id, incident_date::DATE AS incident_day, (isodow(incident_date) - 1)::INT AS weekday,
       dayname(incident_date) AS weekday_name
FROM incidents
