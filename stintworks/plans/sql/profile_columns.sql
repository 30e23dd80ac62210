WITH cells AS (
    SELECT 'laps' AS table_name, column_name, cell.*
    FROM (
        SELECT {
            data_type: typeof(COLUMNS('_number|stint|^speed_|^is_|tyre|_status|_position|^deleted$|_year')),
            number: COLUMNS('_number|stint|^speed_|^is_|tyre|_status|_position|^deleted$|_year')::DOUBLE
        }
        FROM laps
    ) UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'telemetry', column_name, cell.*
    FROM (
        SELECT {
            data_type: typeof(COLUMNS('_year|distance|rpm|speed|gear|throttle|brake|drs|^[xyz]$|_number')),
            number: COLUMNS('_year|distance|rpm|speed|gear|throttle|brake|drs|^[xyz]$|_number')::DOUBLE
        }
        FROM telemetry
    ) UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'weather', column_name, cell.*
    FROM (
        SELECT {
            data_type: typeof(COLUMNS(* EXCLUDE (session_time, event_name, session_name))),
            number: COLUMNS(* EXCLUDE (session_time, event_name, session_name))::DOUBLE
        }
        FROM weather
    ) UNPIVOT (cell FOR column_name IN (*))
)
SELECT table_name, column_name, lower(data_type) AS data_type, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    coalesce((list(DISTINCT value ORDER BY value) FILTER (value IS NOT NULL))[:5], []) AS sample_values,
    bool_and(isfinite(value) AND value = floor(value)) FILTER (data_type = 'DOUBLE') AS all_integral
FROM (SELECT *, CASE WHEN NOT isnan(number) THEN number + 0.0 END AS value FROM cells)
GROUP BY ALL
