SELECT year(incident_date)::INT AS incident_year,
       nullif(regexp_extract(ltrim(primary_situation, ' '), '^[0-9]+'), '') AS situation_code,
       count(*) AS incident_count, sum(coalesce(estimated_property_loss, 0)) AS property_loss,
       sum(coalesce(estimated_contents_loss, 0)) AS contents_loss,
       sum(coalesce(fire_injuries, 0) + coalesce(civilian_injuries, 0)) AS injuries,
       sum(coalesce(fire_fatalities, 0) + coalesce(civilian_fatalities, 0)) AS fatalities
FROM incidents
GROUP BY ALL
