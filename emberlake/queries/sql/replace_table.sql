SELECT row_id, id, incident_date, battalion, neighborhood_district, supervisor_district, data_as_of
FROM (SELECT row_id, {{summary_of_cells}} FROM loaded_cells GROUP BY row_id, id)
