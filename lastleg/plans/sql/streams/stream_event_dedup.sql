-- Each event of the feed once.
SELECT DISTINCT * FROM $feed_events
