-- The stored table with one row per id and column.
SELECT row_key AS id, name,
       if(kind = 'time', strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), text) AS value
FROM (
    FROM (SELECT id AS row_key, COLUMNS(*)::VARCHAR FROM incidents)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE row_key)))
)
JOIN incident_columns USING (name)
