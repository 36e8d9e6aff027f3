SELECT incident_date::DATE AS incident_date, battalion, neighborhood_district, supervisor_district,
       count(id) AS incident_count
FROM incidents
GROUP BY ALL
