WITH spaced AS (
    SELECT *, page_offset != lag(page_offset::BIGINT + page_limit, 1, 0)
                                 OVER (PARTITION BY pull_id ORDER BY page_offset) AS after_gap
    FROM pages_taken
), repeated AS (
    SELECT pull_id FROM pages_taken JOIN page_fields USING (page_id)
    WHERE name = 'id' AND text NOT NULL
    GROUP BY pull_id, text
    HAVING count(*) > 1
)
SELECT pages.pull_id, count(*) AS requests, count(*) FILTER (items IS NULL) AS unreadable,
       count(*) FILTER (record_count < spaced.page_limit) > 0 AS reached_end,
       coalesce(sum(record_count), 0)::BIGINT AS record_count,
       (SELECT count(*) FROM repeated WHERE repeated.pull_id = pages.pull_id) AS repeated_ids,
       count(*) FILTER (after_gap) AS gaps
FROM page_items AS pages LEFT JOIN spaced USING (page_id)
GROUP BY pages.pull_id
