SELECT m.race_year, m.event_name, m.session_name, sent_at, category, flag_kind, message_body, racing_number,
    driver, lap_number, compound, tyre_life, lap_position
FROM (SELECT *, row_number() OVER () AS message_id FROM race_control WHERE racing_number IS NOT NULL) m
LEFT JOIN laps l
    ON l.race_year = m.race_year AND l.event_name = m.event_name AND l.session_name = m.session_name
    AND driver_number = racing_number AND lap_start_date <= sent_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY message_id
    ORDER BY lap_start_date DESC, lap_number DESC, driver DESC, compound DESC, tyre_life DESC, lap_position DESC
)
