SELECT daily_counts.* FROM daily_counts JOIN calendar_days ON date = incident_date WHERE is_holiday
