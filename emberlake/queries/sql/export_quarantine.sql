SELECT row_id, id,
       CASE WHEN id IS NULL THEN 'missing_id' WHEN bad_columns != '' THEN 'bad_value'
            ELSE 'duplicate_id' END AS reason,
       bad_columns, kept_row_id
FROM export_rows
WHERE row_id IS DISTINCT FROM kept_row_id
