-- One card for each driver with a result at a listed event.
-- uses: calendar, careers, profiles
WITH record AS (
    SELECT abbreviation AS code,
        first(full_name ORDER BY event_date DESC, event_name, final_position, full_name)
            FILTER (full_name IS NOT NULL) AS name,
        count(DISTINCT race_year || ' ' || event_name) FILTER (final_position = 1) AS total_wins,
        first(final_position ORDER BY event_date DESC, event_name, final_position) AS last_race_position
    FROM race_results JOIN calendar USING (race_year, event_name)
    WHERE session_name = 'Race' AND abbreviation IS NOT NULL AND final_position IS NOT NULL
    GROUP BY ALL
)
SELECT code AS driver_code, name AS full_name, total_wins,
    (SELECT best_circuit FROM careers WHERE driver = code) AS best_track,
    (SELECT arg_max(p.tyre_management_index, race_year) FROM profiles p WHERE p.driver_code = code)
        AS tyre_management_index,
    last_race_position
FROM record
