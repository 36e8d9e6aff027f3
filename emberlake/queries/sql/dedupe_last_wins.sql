SELECT logical_date, id, winners.record_id, winners.page_no, winners.data_as_of, count(*) AS copies,
       bool_or(due.data_as_of > winners.data_as_of) AS is_stale
FROM winners JOIN due USING (logical_date, id)
GROUP BY ALL
