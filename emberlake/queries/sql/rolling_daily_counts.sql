WITH counted AS (
    SELECT battalion, date, count(*) AS found
    FROM incidents JOIN calendar_days ON date = incident_date::DATE
    WHERE battalion NOT NULL
    GROUP BY ALL
), series AS (
    SELECT battalion, date AS incident_date, coalesce(found, 0) AS incident_count
    FROM (SELECT battalion, min(date) AS first_day, max(date) AS final_day FROM counted GROUP BY ALL)
    JOIN calendar_days ON date BETWEEN first_day AND final_day
    LEFT JOIN counted USING (battalion, date)
)
SELECT *, sum(incident_count) OVER (days RANGE INTERVAL 6 DAYS PRECEDING)::BIGINT AS count_7d,
       sum(incident_count) OVER (days RANGE INTERVAL 27 DAYS PRECEDING)::BIGINT AS count_28d
FROM series
WINDOW days AS (PARTITION BY battalion ORDER BY incident_date)
