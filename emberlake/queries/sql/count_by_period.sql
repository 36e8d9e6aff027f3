WITH totals AS (
    SELECT grain, make_date(year, (month - 1) // months * months + 1, 1) AS period_start, battalion,
           count(*) AS incident_count, count(*) FILTER (is_weekend) AS weekend_count,
           count(*) FILTER (is_holiday) AS holiday_count
    FROM incidents JOIN calendar_days ON date = incident_date::DATE,
         (VALUES ('month', 1), ('quarter', 3), ('semester', 6), ('year', 12)) AS grains (grain, months)
    GROUP BY ALL
)
SELECT totals.*, coalesce(earlier.incident_count, 0) AS prior_year_count
FROM totals
LEFT JOIN totals AS earlier
    ON earlier.grain = totals.grain AND earlier.battalion IS NOT DISTINCT FROM totals.battalion
   AND earlier.period_start + INTERVAL 1 YEAR = totals.period_start
