SELECT year(alarm_dttm)::INT AS alarm_year, battalion, count(*) AS responses,
       list(waited ORDER BY waited)[(count(*) + 1) // 2] AS p50_seconds,
       list(waited ORDER BY waited)[(9 * count(*) + 9) // 10] AS p90_seconds, avg(waited) AS mean_seconds
FROM (
    SELECT *, (epoch_us(arrival_dttm) - epoch_us(alarm_dttm)) // 1000000 AS waited
    FROM incidents
    WHERE arrival_dttm >= alarm_dttm
)
GROUP BY ALL
