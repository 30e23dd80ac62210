SELECT race_year, event_name, driver, count(DISTINCT lap_id) AS lap_rows, count(DISTINCT result_id) AS result_rows,
    count(*) AS matches
FROM (SELECT race_year, event_name, driver, row_number() OVER () AS lap_id FROM laps)
JOIN (SELECT race_year, event_name, abbreviation AS driver, row_number() OVER () AS result_id FROM race_results)
    USING (race_year, event_name, driver)
GROUP BY ALL
