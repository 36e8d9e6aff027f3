WITH tested AS (
    SELECT *, status IN ('fail', 'error') AS failing, row_number() OVER in_order AS place,
           lead(run_started_at) OVER in_order AS next_run
    FROM results_once
    WHERE kind = 'test' AND status != 'skipped'
    WINDOW in_order AS (PARTITION BY node_name ORDER BY run_started_at, run_id)
)
SELECT node_name, arg_min(run_id, place) AS first_run_id, min(run_started_at) AS failing_since,
       count(*) AS failed_runs, max(failures) AS max_failures,
       arg_max_null(next_run, place) AS recovered_at
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY node_name ORDER BY place) AS stretch
    FROM tested
    WHERE failing
)
GROUP BY node_name, stretch
