SELECT * FROM due QUALIFY row_number() OVER (PARTITION BY logical_date, id ORDER BY arrival DESC) = 1
