SELECT * FROM stored_summary
