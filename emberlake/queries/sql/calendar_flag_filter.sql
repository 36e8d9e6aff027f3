SELECT date, weekday_name, count(id) AS incident_count
FROM calendar_days LEFT JOIN incidents ON date = incident_date::DATE
WHERE is_holiday
GROUP BY date, weekday_name
