WITH RECURSIVE paths (run_id, origin, reached, status, hops) USING KEY (run_id, origin, reached) AS (
    SELECT run_id, node_name, node_name, status, 0 FROM results_once WHERE status = 'skipped'
    UNION ALL
    SELECT DISTINCT paths.run_id, paths.origin, depends_on, parent.status, paths.hops + 1
    FROM paths
    JOIN model_edges ON model_edges.node_name = paths.reached AND paths.status = 'skipped'
    JOIN results_once AS parent ON parent.run_id = paths.run_id AND parent.node_name = depends_on
    ANTI JOIN recurring.paths AS known
        ON known.run_id = paths.run_id AND known.origin = paths.origin AND known.reached = depends_on
)
SELECT run_id, origin AS node_name, causes.reached AS root_cause, causes.hops
FROM (SELECT * FROM paths WHERE hops = 0)
LEFT JOIN (SELECT * FROM paths WHERE status IN ('error', 'fail')) AS causes USING (run_id, origin)
