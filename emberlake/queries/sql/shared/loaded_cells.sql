SELECT id, row_id, name, value
FROM export_rows JOIN export_cells USING (row_id)
WHERE row_id = kept_row_id
