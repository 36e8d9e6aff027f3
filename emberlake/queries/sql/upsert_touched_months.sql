WITH placed AS (
    SELECT id, min(logical_date) = DATE '0001-01-01' AS was_stored,
           max(logical_date) = DATE '2025-06-02' AS is_due,
           if(was_stored, date_trunc('month', arg_min_null(value, logical_date)
               FILTER (name = 'incident_date')::TIMESTAMP)::DATE, NULL) AS month_before,
           date_trunc('month', arg_max_null(value, logical_date)
               FILTER (name = 'incident_date')::TIMESTAMP)::DATE AS month_after
    FROM cell_history
    WHERE logical_date IN (DATE '0001-01-01', DATE '2025-06-02')
    GROUP BY id
), sides AS (
    SELECT *, month_before AS month_start, false AS is_after FROM placed WHERE was_stored
    UNION ALL
    SELECT *, month_after, true FROM placed
), marked AS (
    SELECT *, was_stored AND month_before IS DISTINCT FROM month_after AS moved FROM sides
)
SELECT month_start, count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (NOT was_stored) AS inserted, count(*) FILTER (moved AND is_after) AS moved_in,
       count(*) FILTER (moved AND NOT is_after) AS moved_out, count(*) FILTER (is_after) AS rows_after,
       bool_or(is_due) AS touched
FROM marked
GROUP BY month_start
