-- Weather readings with their minute of the session.
-- uses: typed_weather
SELECT *, session_time // 60000000 AS session_minute FROM typed_weather
