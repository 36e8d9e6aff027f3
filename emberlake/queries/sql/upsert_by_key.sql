SELECT {{summary_of_cells}}
FROM (
    SELECT id, name, value FROM stored_cells ANTI JOIN due USING (id)
    UNION ALL
    SELECT id, name, value
    FROM (SELECT id, arg_max(record_id, arrival) AS record_id FROM due GROUP BY id)
    JOIN feed_cells USING (record_id)
)
GROUP BY id
