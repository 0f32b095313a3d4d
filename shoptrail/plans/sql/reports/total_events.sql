SELECT count(*) AS total_events FROM shop_events
