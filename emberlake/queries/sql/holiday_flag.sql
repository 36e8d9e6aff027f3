SELECT id, incident_date::DATE AS incident_day,
       incident_date::DATE IN (SELECT date FROM holiday_days) AS is_holiday
FROM incidents
