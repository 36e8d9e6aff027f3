WITH counted AS (
    SELECT battalion, incident_date::DATE AS incident_date, count(*) AS incident_count
    FROM incidents
    WHERE battalion NOT NULL AND incident_date NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT counted.*, coalesce(sum(earlier.incident_count), 0) / 8 AS baseline
    FROM counted
    LEFT JOIN counted AS earlier
        ON earlier.battalion = counted.battalion
       AND counted.incident_date - earlier.incident_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
)
SELECT *, incident_date IN (SELECT date FROM calendar_days WHERE is_holiday) AS is_holiday
FROM judged
WHERE incident_count >= 3 AND incident_count > 3 * baseline
