SELECT logical_date, strftime(logical_date - 2, '%Y-%m-%dT00:00:00.000000') AS extract_date,
       count(DISTINCT record_id) AS total_records, count(DISTINCT incident_number) AS unique_incidents,
       total_records // 1000 + 1 AS batch_count, count(DISTINCT name) AS column_count,
       if(bool_or(name = 'id'), count(DISTINCT record_id) FILTER (id IS NULL), NULL) AS missing_id_count
FROM (SELECT DISTINCT logical_date FROM feed_records)
LEFT JOIN (SELECT * FROM feed_checked WHERE is_recent) USING (logical_date)
LEFT JOIN feed_cells USING (logical_date, record_id)
GROUP BY logical_date
