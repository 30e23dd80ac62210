-- uses: typed_laps
WITH merged AS (
    SELECT race_year, event_name, driver, lap_number, min(lap_position) AS place,
        coalesce(min(pit_in_time), min(pit_out_time)) IS NOT NULL AS pitted
    FROM typed_laps
    WHERE session_name = 'Race' AND driver IS NOT NULL AND lap_number IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT this.*, earlier.place AS place_before
    FROM merged this JOIN merged earlier USING (race_year, event_name, driver)
    WHERE earlier.lap_number = this.lap_number - 1
), passes AS (
    SELECT race_year, event_name, a.pitted OR b.pitted AS in_pits,
        unnest([a.driver, b.driver]) AS driver, unnest([1, -1]) AS gain
    FROM moves a JOIN moves b USING (race_year, event_name, lap_number)
    WHERE a.place_before > b.place_before AND a.place < b.place
)
SELECT race_year, event_name, driver,
    count(*) FILTER (NOT in_pits AND gain = 1) AS track_passes_made,
    count(*) FILTER (NOT in_pits AND gain = -1) AS track_passes_suffered,
    count(*) FILTER (in_pits AND gain = 1) AS pit_passes_made,
    count(*) FILTER (in_pits AND gain = -1) AS pit_passes_suffered,
    coalesce(sum(gain), 0)::BIGINT AS net_overtakes
FROM (SELECT DISTINCT race_year, event_name, driver FROM merged) LEFT JOIN passes USING (race_year, event_name, driver)
GROUP BY ALL
