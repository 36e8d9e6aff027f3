SELECT id, calendar_days.* FROM incidents JOIN calendar_days ON date = incident_date::DATE
