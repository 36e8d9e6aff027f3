SELECT run_id, count(*) AS nodes, count(*) FILTER (status IN ('error', 'fail')) AS failed,
       count(*) FILTER (status = 'skipped') AS skipped, sum(timed) AS total_seconds,
       first(node_name ORDER BY timed DESC, node_name) FILTER (timed NOT NULL) AS slowest_node,
       max(timed) / sum(timed) AS slowest_share
FROM (
    SELECT *, if(isfinite(duration_seconds) AND duration_seconds > 0, duration_seconds, NULL) AS timed
    FROM results_once
)
GROUP BY run_id
