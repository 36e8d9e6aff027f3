WITH compared AS (
    SELECT winners.record_id, winners.data_as_of AS version,
           earlier.id IS NULL AND incidents.id IS NULL AS is_new,
           coalesce(earlier.data_as_of, incidents.data_as_of) AS previous
    FROM winners
    ASOF LEFT JOIN winners AS earlier
        ON earlier.id = winners.id AND earlier.logical_date < winners.logical_date
    LEFT JOIN incidents ON incidents.id = winners.id
)
SELECT logical_date, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new AND (previous IS NULL OR version > previous)) AS newer,
       count(*) FILTER (version = previous) AS reread, count(*) FILTER (version < previous) AS stale,
       count(*) FILTER (fault IS NULL AND is_recent AND version IS NULL) AS superseded
FROM feed_checked LEFT JOIN compared USING (record_id)
GROUP BY logical_date
