SELECT pull_id, page_offset, pos, page_id, max(text) FILTER (name = 'id') AS id,
       max(text) FILTER (name = 'data_as_of') AS data_as_of, max(text) FILTER (name = 'point') AS point,
       count(name)::INT AS field_count
FROM pages_taken JOIN page_objects USING (page_id) LEFT JOIN page_fields USING (page_id, pos)
GROUP BY pull_id, page_offset, pos, page_id
