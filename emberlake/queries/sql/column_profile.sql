SELECT name AS column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count, coalesce(max(copies) FILTER (value NOT NULL), 0) AS top_count,
       max(length(value)) FILTER (kind = 'text')::INT AS max_length
FROM incident_columns
LEFT JOIN (SELECT name, value, count(*) AS copies FROM stored_cells GROUP BY ALL) USING (name)
GROUP BY name
