SELECT {{summary_of_cells}} FROM loaded_cells GROUP BY id
