SELECT count(*) AS event_count FROM stored_events WHERE date = DATE '2026-01-01'
