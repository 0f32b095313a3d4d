-- The events that can be placed in a session, in time and on a page.
SELECT * FROM stored_events WHERE session_id <> '' AND page <> '' AND event_timestamp IS NOT NULL
