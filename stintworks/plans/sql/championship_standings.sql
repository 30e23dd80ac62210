-- uses: calendar
WITH kept AS (
    SELECT *, coalesce(nullif(points, 'NaN'), 0)::DECIMAL(28, 12) AS scored
    FROM race_results JOIN calendar USING (race_year, event_name)
    WHERE session_name IN ('Race', 'Sprint') AND abbreviation IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY race_year, event_name, session_name, abbreviation
        ORDER BY final_position DESC NULLS LAST, scored, team_name NULLS LAST
    ) = 1
), counted AS (
    SELECT *, unnest(['driver', 'team']) AS kind, unnest([abbreviation, team_name]) AS entrant FROM kept
), totals AS (
    SELECT race_year, days.event_date, kind, entrant, sum(scored)::DOUBLE AS total_points,
        count(*) FILTER (session_name = 'Race' AND final_position = 1) AS wins
    FROM (SELECT DISTINCT race_year, event_date FROM kept) days JOIN counted USING (race_year)
    WHERE counted.event_date <= days.event_date AND entrant IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY race_year, event_date, kind ORDER BY total_points DESC, wins DESC)
    AS championship_position
FROM totals
