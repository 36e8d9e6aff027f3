WITH raw AS (
    SELECT count(*) AS offered_rows, count(*) FILTER (id IS NULL) AS missing_id_rows,
           (SELECT count(id) FROM (SELECT id FROM export_rows GROUP BY id HAVING count(*) > 1))
               AS repeated_ids,
           count(*) FILTER (bad_columns != '') AS bad_value_rows, max(data_as_of) AS newest
    FROM export_rows
), judged AS (
    SELECT *, missing_id_rows + repeated_ids + bad_value_rows = 0 AS published FROM raw
)
SELECT 'raw' AS attempt, offered_rows, missing_id_rows, repeated_ids, bad_value_rows, published,
       if(published, offered_rows, (SELECT count(*) FROM incidents)) AS visible_rows,
       if(published, newest, (SELECT max(data_as_of) FROM incidents)) AS newest_change
FROM judged
UNION ALL
SELECT 'repaired', count(*), 0, 0, 0, true, count(*), max(data_as_of)
FROM export_rows
WHERE row_id = kept_row_id
