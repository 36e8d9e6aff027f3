SELECT run_started_at::DATE AS run_day, node_name, count(*) AS runs,
       count(*) FILTER (status IN ('error', 'fail')) AS failures,
       avg(duration_seconds) FILTER (status != 'skipped' AND isfinite(duration_seconds)) AS avg_seconds
FROM results_once
GROUP BY ALL
