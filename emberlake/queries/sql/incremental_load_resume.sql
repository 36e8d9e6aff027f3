SELECT * FROM current_summary
