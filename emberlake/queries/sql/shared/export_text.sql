-- The export with one row per cell, and null tokens as null.
SELECT row_id, name, if(cell IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, cell) AS text
FROM incident_export UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE row_id)))
