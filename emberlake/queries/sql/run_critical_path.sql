WITH RECURSIVE timed AS (
    SELECT run_id, node_name, started_at, duration_seconds AS seconds
    FROM results_once
    WHERE started_at IS NOT NULL AND isfinite(duration_seconds) AND duration_seconds > 0
), follows AS (
    SELECT DISTINCT a.run_id, a.node_name AS earlier, a.seconds AS earlier_seconds,
           b.node_name AS later, b.seconds AS later_seconds
    FROM model_edges AS edge
    JOIN timed AS a ON a.node_name = edge.depends_on
    JOIN timed AS b ON b.node_name = edge.node_name AND b.run_id = a.run_id
    WHERE a.started_at < b.started_at
), ending AS (
    SELECT run_id, node_name, seconds AS length FROM timed
    UNION ALL
    SELECT run_id, later, max(length + later_seconds)
    FROM ending JOIN follows USING (run_id) WHERE earlier = node_name GROUP BY run_id, later
), starting AS (
    SELECT run_id, node_name, seconds AS length FROM timed
    UNION ALL
    SELECT run_id, earlier, max(length + earlier_seconds)
    FROM starting JOIN follows USING (run_id) WHERE later = node_name GROUP BY run_id, earlier
)
SELECT run_id, node_name, upstream AS upstream_seconds,
       upstream + (downstream - seconds) AS through_seconds,
       max(upstream) OVER (PARTITION BY run_id) AS critical_seconds
FROM timed
JOIN (SELECT run_id, node_name, max(length) AS upstream FROM ending GROUP BY ALL) USING (run_id, node_name)
JOIN (SELECT run_id, node_name, max(length) AS downstream FROM starting GROUP BY ALL) USING (run_id, node_name)
