-- uses: enriched_laps, sound_seasons, profiles
SELECT race_year, if(sound, 'loaded', 'failed') AS outcome, raw_laps, laps_with_speed,
    if(sound, raw_laps, 0) AS loaded_laps,
    if(sound, (SELECT count(*) FROM profiles p WHERE p.race_year = s.race_year), 0) AS profiles
FROM (
    SELECT race_year, race_year IN (FROM sound_seasons) AS sound, count(*) AS raw_laps,
        count(coalesce(sector1_speed_avg, sector2_speed_avg, sector3_speed_avg)) AS laps_with_speed
    FROM enriched_laps
    GROUP BY race_year
) s
