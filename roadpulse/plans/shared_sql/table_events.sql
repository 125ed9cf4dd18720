-- The table of events, with the same id column as other sources of events.
SELECT *, event_id AS id FROM speed_events
