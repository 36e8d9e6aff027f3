WITH final_rows AS (SELECT * FROM current_summary LEFT JOIN calendar_days ON date = incident_date::DATE)
{{three_marts}}
