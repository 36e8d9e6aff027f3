WITH cells AS (
    SELECT page_id, pos, name, kind, text, {{typed_value}} AS value
    FROM page_fields LEFT JOIN incident_columns USING (name)
), good AS (
    SELECT page_id, pos, max(value) FILTER (name = 'id') AS id,
           max(value) FILTER (name = 'data_as_of')::TIMESTAMP AS data_as_of,
           max(value) FILTER (name = 'incident_date')::TIMESTAMP AS incident_date,
           max(value) FILTER (name = 'battalion') AS battalion
    FROM cells
    GROUP BY page_id, pos
    HAVING NOT bool_or(kind IS NULL OR text NOT NULL AND value IS NULL)
), newest AS (
    SELECT * FROM good
    WHERE id NOT NULL AND data_as_of NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY data_as_of DESC, page_id DESC, pos DESC) = 1
)
SELECT newest.id, if(target.id IS NULL, 'inserted', 'updated') AS action,
       target.data_as_of AS old_data_as_of, newest.data_as_of, newest.incident_date, newest.battalion
FROM newest LEFT JOIN current_summary AS target ON target.id = newest.id
WHERE target.data_as_of IS NULL OR target.data_as_of < newest.data_as_of
