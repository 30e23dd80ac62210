-- The strategy of each driver and team in each race, with the race's first-stop terciles.
-- uses: standing_laps
WITH entries AS (
    SELECT race_year, event_name, country, driver, team, min(lap_number) FILTER (stint = 2) AS first_pit_lap,
        max(stint) AS total_stints,
        max(compound) FILTER (stint = 1) AS stint1_compound, max(compound) FILTER (stint = 2) AS stint2_compound
    FROM standing_laps
    WHERE stint IS NOT NULL
    GROUP BY ALL
), races AS (
    SELECT race_year, event_name, avg(first_pit_lap) AS circuit_avg_pit_lap,
        list(first_pit_lap ORDER BY first_pit_lap)[(count(*) + 2) // 3] AS pit_lap_p33,
        list(first_pit_lap ORDER BY first_pit_lap)[(2 * count(*) + 2) // 3] AS pit_lap_p66
    FROM entries
    WHERE first_pit_lap IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM entries LEFT JOIN races USING (race_year, event_name)
