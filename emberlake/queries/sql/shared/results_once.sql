SELECT DISTINCT * FROM run_results
