WITH typed AS (
    SELECT date, year AS incident_year,
           CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'workday' END AS day_type
    FROM calendar_days
), found AS (
    SELECT incident_year, battalion, day_type AS found_on
    FROM incidents JOIN typed ON date = incident_date::DATE
)
SELECT incident_year, battalion, day_type, day_count,
       count(*) FILTER (found_on = day_type) AS incident_count, incident_count / day_count AS per_day
FROM found
JOIN (SELECT incident_year, day_type, count(*)::INT AS day_count FROM typed GROUP BY ALL)
    USING (incident_year)
GROUP BY incident_year, battalion, day_type, day_count
