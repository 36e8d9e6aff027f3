WITH published AS (
    SELECT data_as_of,
           if(data_loaded_at::TIME = TIME '00:00:00', data_loaded_at::DATE, data_loaded_at::DATE + 1)
               AS first_run
    FROM incidents
    WHERE data_as_of NOT NULL AND data_loaded_at NOT NULL
)
SELECT lookback_days, count(first_run) AS changes,
       count(*) FILTER (data_as_of < first_run - lookback_days) AS missed,
       missed / nullif(changes, 0) AS missed_share
FROM (SELECT range::INT AS lookback_days FROM range(1, 8)) LEFT JOIN published ON true
GROUP BY lookback_days
