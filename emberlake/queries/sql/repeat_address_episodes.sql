WITH calls AS (
    SELECT translate(trim(regexp_replace(address, '[ \t\r\n]+', ' ', 'g'), ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS address_key,
           alarm_dttm, incident_number,
           epoch_us(alarm_dttm) - lag(epoch_us(alarm_dttm))
               OVER (PARTITION BY address_key ORDER BY alarm_dttm) > 86400000000 AS after_gap
    FROM incidents
    WHERE alarm_dttm NOT NULL AND address_key != ''
)
SELECT address_key, min(alarm_dttm) AS first_alarm, max(alarm_dttm) AS last_alarm,
       count(DISTINCT incident_number) AS distinct_incidents, count(*) AS exposures
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY address_key ORDER BY alarm_dttm) AS episode
    FROM calls
)
GROUP BY address_key, episode
HAVING distinct_incidents >= 2
