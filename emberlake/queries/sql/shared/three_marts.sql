-- The three marts of the relation `final_rows`.
SELECT mart, incident_date::DATE AS incident_date, battalion, neighborhood_district,
       supervisor_district, count(*) AS incident_count
FROM (
    SELECT *, unnest(['time', if(is_weekend, 'weekend', NULL), if(is_holiday, 'holiday', NULL)]) AS mart
    FROM final_rows
)
WHERE mart IS NOT NULL
GROUP BY ALL
