SELECT node_name, run_id, run_started_at, duration_seconds,
       median(duration_seconds) OVER recent AS baseline_seconds,
       duration_seconds / baseline_seconds AS slowdown
FROM results_once
WHERE kind = 'model' AND status = 'success' AND isfinite(duration_seconds) AND duration_seconds > 0
WINDOW recent AS (
    PARTITION BY node_name ORDER BY run_started_at, run_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 5 AND duration_seconds > 2 * baseline_seconds
