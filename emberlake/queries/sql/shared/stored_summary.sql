SELECT {{summary_of_cells}} FROM stored_cells GROUP BY id
