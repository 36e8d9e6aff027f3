WITH RECURSIVE paths (upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT DISTINCT depends_on, node_name, 1 FROM model_edges
    UNION ALL
    SELECT DISTINCT paths.upstream, node_name, paths.hops + 1
    FROM paths JOIN model_edges ON depends_on = paths.downstream
    ANTI JOIN recurring.paths AS known ON known.upstream = paths.upstream AND known.downstream = node_name
)
SELECT * FROM paths WHERE upstream != downstream
