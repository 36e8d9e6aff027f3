SELECT id, 'missing_date' AS rule_name, incident_date FROM incidents WHERE incident_date IS NULL
UNION ALL
SELECT id, 'outside_calendar', incident_date FROM incidents
WHERE year(incident_date) NOT BETWEEN 2000 AND 2027
UNION ALL
SELECT id, 'date_differs_from_alarm', incident_date FROM incidents
WHERE incident_date::DATE != alarm_dttm::DATE
UNION ALL
SELECT id, 'arrival_before_alarm', incident_date FROM incidents WHERE arrival_dttm < alarm_dttm
UNION ALL
SELECT id, 'close_before_arrival', incident_date FROM incidents WHERE close_dttm < arrival_dttm
