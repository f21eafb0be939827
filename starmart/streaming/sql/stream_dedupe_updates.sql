SELECT DISTINCT * FROM feed_updates
