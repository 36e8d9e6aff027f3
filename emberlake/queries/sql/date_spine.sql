SELECT date, count(id) AS incident_count
FROM calendar_days LEFT JOIN incidents ON date = incident_date::DATE
GROUP BY date
