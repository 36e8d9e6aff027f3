SELECT * FROM calendar_days
