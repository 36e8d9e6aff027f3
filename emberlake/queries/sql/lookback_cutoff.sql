SELECT logical_date, count(*) AS fetched_records, (logical_date - 2)::TIMESTAMP AS cutoff,
       strftime(logical_date - 2, '%Y-%m-%dT00:00:00.000000') AS cutoff_text
FROM feed_records
GROUP BY logical_date
