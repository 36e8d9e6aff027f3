SELECT page_id, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS object
FROM page_items
