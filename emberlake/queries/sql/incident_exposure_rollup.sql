SELECT incident_number, count(*) OVER incident AS exposures, id AS main_id, battalion, primary_situation,
       min(alarm_dttm) OVER incident AS first_alarm, max(close_dttm) OVER incident AS last_close,
       sum(list_sum([estimated_property_loss, estimated_contents_loss])) OVER incident AS total_loss
FROM incidents
WHERE incident_number NOT NULL
WINDOW incident AS (PARTITION BY incident_number)
QUALIFY row_number() OVER (incident ORDER BY exposure_number NULLS LAST, id) = 1
