-- Each event once, with the facts that laps take from it.
SELECT DISTINCT race_year, event_name, country, circuit_location, official_event_name, event_date, event_format
FROM race_events
