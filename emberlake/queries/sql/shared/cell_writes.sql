-- Every cell that a daily merge sets: each winner's value for each column of its batch.
SELECT winners.id, winners.logical_date, spoken.name, given.value
FROM winners
JOIN (
    SELECT DISTINCT logical_date, name FROM feed_cells SEMI JOIN due USING (record_id)
) AS spoken USING (logical_date)
LEFT JOIN feed_cells AS given ON given.record_id = winners.record_id AND given.name = spoken.name
