SELECT count(DISTINCT incident_number) AS unique_incidents FROM feed_checked
