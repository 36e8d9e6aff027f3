-- The stored cells, dated before any batch, and all later writes.
SELECT id, DATE '0001-01-01' AS logical_date, name, value FROM stored_cells
UNION ALL
SELECT * FROM cell_writes
