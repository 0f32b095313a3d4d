SELECT * EXCLUDE (arrived_at, page) FROM stored_events WHERE event_id = 'test-1767268800'
