SELECT id, incident_date::DATE AS incident_day, day(incident_date)::INT AS day,
       month(incident_date)::INT AS month, year(incident_date)::INT AS year,
       quarter(incident_date)::INT AS quarter
FROM incidents
