SELECT date_trunc('hour', data_as_of) AS hour_start, count(*) AS record_count,
       count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (fetched_at > data_as_of + INTERVAL 24 HOURS) AS late_records
FROM due
GROUP BY ALL
