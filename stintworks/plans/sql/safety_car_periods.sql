-- uses: typed_laps
WITH calls AS (
    SELECT * FROM race_control WHERE category = 'SafetyCar' AND sent_at IS NOT NULL
), openings AS (
    SELECT race_year, event_name, session_name, sent_at, (
        SELECT min(c.sent_at)
        FROM calls c
        WHERE c.race_year = o.race_year AND c.event_name = o.event_name AND c.session_name = o.session_name
            AND c.message_status IN ('ENDING', 'IN THIS LAP') AND c.sent_at > o.sent_at
    ) AS ended_at
    FROM calls o
    WHERE message_status = 'DEPLOYED'
), periods AS (
    SELECT race_year, event_name, session_name, min(sent_at) AS started_at, ended_at FROM openings GROUP BY ALL
)
SELECT p.race_year, p.event_name, p.session_name, started_at, ended_at,
    count(DISTINCT lap_number || ' ' || driver) AS laps_started,
    count(DISTINCT lap_number || ' ' || driver) FILTER (pit_in_time IS NOT NULL) AS pit_laps
FROM periods p
LEFT JOIN typed_laps l
    ON l.race_year = p.race_year AND l.event_name = p.event_name AND l.session_name = p.session_name
    AND started_at <= lap_start_date AND lap_start_date < coalesce(ended_at, 'infinity')
GROUP BY ALL
