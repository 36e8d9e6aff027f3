SELECT row_id, name, text, {{typed_value}} AS value
FROM export_text JOIN incident_columns USING (name)
