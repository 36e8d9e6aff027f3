SELECT *, id IN (SELECT id FROM due WHERE logical_date > DATE '2025-06-08') AS is_pending
FROM current_summary
