-- The championship events that have been run.
SELECT DISTINCT * FROM race_events WHERE event_date < DATE '2025-07-01' AND event_format != 'testing'
