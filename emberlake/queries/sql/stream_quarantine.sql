SELECT record_id, logical_date, coalesce(fault, 'not_due') AS reason, payload
FROM feed_checked ANTI JOIN due USING (record_id)
