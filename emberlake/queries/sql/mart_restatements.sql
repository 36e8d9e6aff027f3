SELECT incident_date::DATE AS incident_date, battalion, neighborhood_district, supervisor_district,
       count(*) FILTER (sign = -1) AS count_before, count(*) FILTER (sign = 1) AS count_after,
       sum(sign)::BIGINT AS count_change
FROM (SELECT *, -1 AS sign FROM stored_summary UNION ALL SELECT *, 1 FROM current_summary)
GROUP BY ALL
HAVING sum(sign) != 0
