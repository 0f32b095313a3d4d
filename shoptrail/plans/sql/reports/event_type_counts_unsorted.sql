SELECT * FROM events_by_type
