-- The daily merges from the start, as if the two keys had always been columns.
WITH widened AS (
    SELECT record_id, logical_date, if(kind IS NULL, text, value) AS value, text,
           CASE WHEN name = ':@zone_ref' THEN 'zone_ref' WHEN name = 'review.state' THEN 'review_state'
                WHEN kind IS NOT NULL THEN name END AS target
    FROM feed_cells
), accepted AS (
    SELECT * FROM feed_checked
    WHERE id IS NOT NULL AND is_recent AND record_id NOT IN (
        SELECT record_id FROM widened WHERE target IS NULL OR (text NOT NULL AND value IS NULL))
), last_records AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY logical_date, id ORDER BY arrival DESC) = 1
), writes AS (
    SELECT last_records.id, last_records.logical_date, spoken.target AS name, given.value
    FROM last_records
    JOIN (
        SELECT DISTINCT logical_date, target FROM widened SEMI JOIN accepted USING (record_id)
    ) AS spoken USING (logical_date)
    LEFT JOIN widened AS given
        ON given.record_id = last_records.record_id AND given.target = spoken.target
    UNION ALL
    SELECT id, DATE '0001-01-01', name, value FROM stored_cells
), final_cells AS (
    SELECT id, name, arg_max_null(value, logical_date) AS value FROM writes GROUP BY ALL
)
SELECT old_columns.* EXCLUDE (other_values), zone_ref, review_state, other_values
FROM (
    SELECT {{summary_of_cells}}
    FROM final_cells WHERE name NOT IN ('zone_ref', 'review_state') GROUP BY id
) AS old_columns
JOIN (
    SELECT id, max(value) FILTER (name = 'zone_ref') AS zone_ref,
           max(value) FILTER (name = 'review_state') AS review_state
    FROM final_cells GROUP BY id
) USING (id)
