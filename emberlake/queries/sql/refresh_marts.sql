WITH final_rows AS (SELECT * FROM incidents LEFT JOIN calendar_days ON date = incident_date::DATE)
{{three_marts}}
