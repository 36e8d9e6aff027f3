SELECT record_id, logical_date, NULL::BIGINT AS page_id, NULL::INT AS pos,
       max(text) FILTER (name = 'id') AS id, max(text) FILTER (name = 'data_as_of') AS data_as_of
FROM feed_records LEFT JOIN feed_cells USING (record_id, logical_date)
GROUP BY record_id, logical_date
UNION ALL
SELECT NULL, NULL, page_id, pos, max(text) FILTER (name = 'id'), max(text) FILTER (name = 'data_as_of')
FROM page_objects LEFT JOIN page_fields USING (page_id, pos)
GROUP BY page_id, pos
