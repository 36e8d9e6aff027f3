WITH best AS (
    SELECT id, record_id
    FROM (
        SELECT id, data_as_of, arrival, record_id FROM feed_checked WHERE fault IS NULL
        UNION ALL
        SELECT id, data_as_of, NULL, NULL FROM incidents
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY data_as_of DESC NULLS LAST, arrival DESC NULLS LAST)
)
SELECT {{summary_of_cells}}
FROM (
    SELECT id, name, value FROM best JOIN stored_cells USING (id) WHERE record_id IS NULL
    UNION ALL
    SELECT id, name, value FROM best JOIN feed_cells USING (record_id)
)
GROUP BY id
