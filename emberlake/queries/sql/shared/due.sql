SELECT * FROM feed_checked WHERE fault IS NULL AND is_recent
