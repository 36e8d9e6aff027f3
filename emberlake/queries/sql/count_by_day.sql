SELECT * FROM daily_counts
