SELECT count(*) AS missing_id_count FROM feed_checked WHERE fault = 'missing_id'
