WITH outcomes AS (
    SELECT logical_date,
           CASE WHEN count(fault) > 0 THEN 'refused' WHEN bool_or(is_recent) THEN 'published'
                ELSE 'empty' END AS outcome,
           count(fault) AS faulty_records
    FROM feed_checked
    GROUP BY logical_date
), versions AS (
    SELECT id, DATE '0001-01-01' AS since, data_as_of FROM incidents
    UNION ALL
    SELECT id, logical_date, data_as_of
    FROM winners JOIN outcomes USING (logical_date)
    WHERE outcome = 'published'
), visible AS (
    SELECT outcomes.*, id, arg_max_null(data_as_of, since) AS data_as_of
    FROM outcomes LEFT JOIN versions ON since <= logical_date
    GROUP BY ALL
)
SELECT logical_date, outcome, faulty_records, count(id) AS visible_rows,
       count(*) FILTER (data_as_of >= logical_date - 2) AS recent_rows
FROM visible
GROUP BY logical_date, outcome, faulty_records
