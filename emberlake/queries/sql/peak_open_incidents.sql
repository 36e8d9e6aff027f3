WITH spans AS (SELECT * FROM incidents WHERE close_dttm > alarm_dttm)
SELECT battalion, moment::DATE AS alarm_day, count(*) AS peak_open, moment AS peak_at
FROM (SELECT DISTINCT battalion, alarm_dttm AS moment FROM spans) JOIN spans USING (battalion)
WHERE alarm_dttm <= moment AND moment < close_dttm
GROUP BY battalion, moment
QUALIFY row_number() OVER (PARTITION BY battalion, alarm_day ORDER BY peak_open DESC, moment) = 1
