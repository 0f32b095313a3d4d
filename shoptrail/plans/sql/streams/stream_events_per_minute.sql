SELECT * FROM events_per_minute
