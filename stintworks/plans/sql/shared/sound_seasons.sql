-- The seasons whose calendar lists no event twice.
SELECT race_year FROM race_events
EXCEPT
SELECT race_year FROM race_events GROUP BY race_year, event_name HAVING count(*) > 1
