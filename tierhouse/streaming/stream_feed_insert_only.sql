-- Each change of the feed once.
SELECT DISTINCT * FROM client_feed
