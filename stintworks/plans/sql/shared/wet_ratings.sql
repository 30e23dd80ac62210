-- Each driver's pace against the field, and places gained, in the rain.
-- uses: typed_laps, typed_weather
WITH flying AS (
    SELECT race_year, event_name, driver, lap_number, lap_time, rainfall
    FROM (SELECT *, row_number() OVER () AS lap_id FROM typed_laps)
    JOIN typed_weather USING (race_year, event_name, session_name)
    WHERE session_name = 'Race' AND NOT deleted AND track_status < 4 AND lap_time BETWEEN 60000000 AND 180000000
        AND driver IS NOT NULL AND lap_number > 1 AND pit_in_time IS NULL AND pit_out_time IS NULL
        AND session_time <= lap_start_time
    QUALIFY 1 = row_number() OVER (
        PARTITION BY lap_id
        ORDER BY session_time DESC, track_temp DESC, air_temp DESC, humidity DESC, wind_speed DESC, rainfall DESC
    )
), gaps AS (
    SELECT *, 100 * (best / median(best) OVER field - 1) AS gap
    FROM (SELECT * EXCLUDE (lap_time), min(lap_time) AS best FROM flying WHERE rainfall IS NOT NULL GROUP BY ALL)
    WINDOW field AS (PARTITION BY race_year, event_name, lap_number, rainfall)
    QUALIFY count(*) OVER field > 1
), pace AS (
    SELECT driver, count(DISTINCT race_year || ' ' || event_name) FILTER (rainfall) AS wet_races,
        count(*) FILTER (rainfall) AS wet_laps, avg(gap) FILTER (rainfall) AS wet, avg(gap) FILTER (NOT rainfall) AS dry
    FROM gaps
    GROUP BY driver
), places AS (
    SELECT driver, avg(gain) AS gained, sum(gain) / (count(*) + 2) / 10 AS credit
    FROM (
        SELECT race_year, event_name, abbreviation AS driver, min(grid_position - final_position) AS gain
        FROM race_results
        WHERE session_name = 'Race' AND grid_position > 0 AND final_position IS NOT NULL
        GROUP BY ALL
    ) SEMI JOIN (FROM gaps WHERE rainfall) USING (race_year, event_name, driver)
    GROUP BY driver
)
SELECT driver AS driver_code, wet_races, wet_laps,
    round(wet::DECIMAL(30, 11), 3)::DOUBLE AS wet_gap_percent,
    round(dry::DECIMAL(30, 11), 3)::DOUBLE AS dry_gap_percent,
    round(gained::DECIMAL(30, 11), 2)::DOUBLE AS wet_places_gained,
    round((5 + 5 * tanh(coalesce(credit, 0) - wet * wet_laps / (wet_laps + 10)))::DECIMAL(30, 11), 2)::DOUBLE
        AS wet_weather_rating
FROM pace LEFT JOIN places USING (driver)
