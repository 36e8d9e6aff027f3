SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY incident_count DESC, neighborhood_district)::INT
           AS place,
       neighborhood_district, incident_count,
       incident_count / sum(incident_count) OVER (PARTITION BY month_start) AS share
FROM (
    SELECT date_trunc('month', incident_date)::DATE AS month_start, neighborhood_district,
           count(*) AS incident_count
    FROM incidents
    WHERE incident_date NOT NULL AND neighborhood_district NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 5
