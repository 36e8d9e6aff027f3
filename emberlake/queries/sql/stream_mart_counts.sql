SELECT incident_date::DATE AS incident_date, battalion, neighborhood_district, supervisor_district,
       count(*) AS incident_count, coalesce(is_weekend, false) AS is_weekend,
       coalesce(is_holiday, false) AS is_holiday
FROM current_summary LEFT JOIN calendar_days ON date = incident_date::DATE
GROUP BY ALL
