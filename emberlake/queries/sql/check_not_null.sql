SELECT row_id, coalesce(string_agg(name || '=' || text, '|' ORDER BY name), '') AS other_values
FROM export_text
GROUP BY row_id
HAVING count(text) FILTER (name = 'id') = 0
