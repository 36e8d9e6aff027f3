WITH alarms AS (SELECT * FROM incidents WHERE alarm_dttm NOT NULL), slots AS (
    SELECT battalion, (range // 24)::INT AS weekday, (range % 24)::INT AS alarm_hour
    FROM (SELECT DISTINCT battalion FROM alarms), range(168)
)
SELECT slots.*, count(id) AS incident_count,
       sum(coalesce(suppression_personnel, 0) + coalesce(ems_personnel, 0) + coalesce(other_personnel, 0))
           AS personnel
FROM slots
LEFT JOIN alarms
    ON alarms.battalion IS NOT DISTINCT FROM slots.battalion
   AND isodow(alarm_dttm) - 1 = weekday AND hour(alarm_dttm) = alarm_hour
GROUP BY ALL
