-- One row per series position of every response with a series.
WITH r AS (
    SELECT response_id, hourly,
           greatest(coalesce(len(hourly."time"), 0), coalesce(len(hourly.temperature_2m), 0),
                    coalesce(len(hourly.relative_humidity_2m), 0), coalesce(len(hourly.wind_speed_10m), 0)) AS n
    FROM weather_responses WHERE hourly IS NOT NULL),
e AS (SELECT response_id, hourly, unnest(generate_series(1, n)) AS i FROM r WHERE n > 0)
SELECT response_id, CAST(i - 1 AS INTEGER) AS idx, hourly."time"[i] AS "time",
       hourly.temperature_2m[i] AS temperature_2m, hourly.relative_humidity_2m[i] AS relative_humidity_2m,
       hourly.wind_speed_10m[i] AS wind_speed_10m
FROM e
