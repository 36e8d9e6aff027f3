SELECT incident_date::DATE AS incident_date, station_area, count(*) AS incident_count
FROM incidents
GROUP BY ALL
