WITH sightings AS (
    SELECT id, DATE '0001-01-01' AS seen FROM incidents UNION ALL SELECT id, logical_date FROM due
), counted AS (
    SELECT logical_date,
           (SELECT count(*) FROM due WHERE due.logical_date = batch.logical_date) AS records_processed,
           (SELECT count(DISTINCT id) FROM sightings WHERE seen < logical_date) AS pre_count,
           (SELECT count(DISTINCT id) FROM sightings WHERE seen <= logical_date) AS post_count
    FROM (SELECT DISTINCT logical_date FROM feed_records) AS batch
)
SELECT *, post_count - pre_count AS net_change, post_count - pre_count AS inserted,
       records_processed - (post_count - pre_count) AS updated
FROM counted
