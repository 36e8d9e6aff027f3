SELECT * FROM stored_summary WHERE data_as_of >= TIMESTAMP '2025-05-30'
