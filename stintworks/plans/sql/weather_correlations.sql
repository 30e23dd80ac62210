-- uses: green_wide_laps, minute_readings
WITH races AS (
    SELECT event_name, race_year, count(*) AS sample_size,
        avg(track_temp) AS track, avg(air_temp) AS air, avg(humidity) AS damp,
        CASE WHEN least(regr_sxx(sec, track_temp), regr_syy(sec, track_temp)) > 1e-9
            THEN corr(sec, track_temp) END AS track_pace,
        CASE WHEN least(regr_sxx(sector1_speed_avg, track_temp), regr_syy(sector1_speed_avg, track_temp)) > 1e-9
            THEN corr(sector1_speed_avg, track_temp) END AS track_speed,
        CASE WHEN least(regr_sxx(sec, air_temp), regr_syy(sec, air_temp)) > 1e-9
            THEN corr(sec, air_temp) END AS air_pace,
        CASE WHEN least(regr_sxx(sec, humidity), regr_syy(sec, humidity)) > 1e-9
            THEN corr(sec, humidity) END AS damp_pace
    FROM (SELECT *, lap_start_time // 60000000 AS session_minute FROM green_wide_laps WHERE sec BETWEEN 60 AND 180)
    JOIN minute_readings USING (race_year, event_name, session_name, session_minute)
    GROUP BY ALL
)
SELECT event_name, race_year, sample_size,
    round(track::DECIMAL(30, 11), 1)::DOUBLE AS avg_track_temp,
    round(air::DECIMAL(30, 11), 1)::DOUBLE AS avg_air_temp,
    round(damp::DECIMAL(30, 11), 1)::DOUBLE AS avg_humidity,
    round(track_pace::DECIMAL(30, 11), 4)::DOUBLE AS corr_tracktemp_laptime,
    round(track_speed::DECIMAL(30, 11), 4)::DOUBLE AS corr_tracktemp_sector1speed,
    round(air_pace::DECIMAL(30, 11), 4)::DOUBLE AS corr_airtemp_laptime,
    round(damp_pace::DECIMAL(30, 11), 4)::DOUBLE AS corr_humidity_laptime
FROM races
