SELECT *
FROM (
    SELECT page_id, pull_id, page_offset, page_limit, len(items) AS record_count
    FROM page_items
    WHERE items NOT NULL
    QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id, page_offset)
)
QUALIFY 0 = count(*) FILTER (record_count < page_limit) OVER (
    PARTITION BY pull_id ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
