-- uses: classified
SELECT driver AS driver_code, race_year, count(*) AS races_entered, count(*) FILTER (final_position = 1) AS wins,
    count(*) FILTER (final_position <= 3) AS podiums, sum(coalesce(points, 0)) AS total_points,
    avg(final_position) AS avg_finish_position
FROM (
    FROM classified
    QUALIFY 1 = row_number() OVER (
        PARTITION BY race_year, event_name, driver ORDER BY final_position DESC, coalesce(points, 0)
    )
)
GROUP BY ALL
