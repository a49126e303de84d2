-- Stored records as rounded-location, dated weather rows.
WITH record_scan AS (
    SELECT
        object_key,
        json_extract_string(body, '$.quake_time') AS quake_time,
        TRY_CAST(json_extract(body, '$.latitude') AS DOUBLE) AS latitude,
        TRY_CAST(json_extract(body, '$.longitude') AS DOUBLE) AS longitude,
        TRY_CAST(json_extract(body, '$.temperature_2m') AS DOUBLE) AS temperature_2m,
        TRY_CAST(json_extract(body, '$.relative_humidity_2m') AS DOUBLE) AS relative_humidity_2m,
        TRY_CAST(json_extract(body, '$.wind_speed_10m') AS DOUBLE) AS wind_speed_10m
    FROM weather_records
    WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
),
weather_rows AS (
    SELECT
        object_key,
        CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(18, 8)), 2) AS DOUBLE) AS weather_latitude,
        CAST(round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(18, 8)), 2) AS DOUBLE) AS weather_longitude,
        CASE WHEN regexp_full_match(quake_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
             THEN TRY_CAST(replace(quake_time, 'T', ' ') AS TIMESTAMP) END AS weather_time,
        temperature_2m,
        relative_humidity_2m,
        wind_speed_10m
    FROM record_scan
    WHERE quake_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
weather_norm AS (
    SELECT
        object_key, weather_latitude, weather_longitude, weather_time,
        CAST(weather_time AS DATE) AS weather_date,
        temperature_2m, relative_humidity_2m, wind_speed_10m
    FROM weather_rows
)
SELECT * FROM weather_norm
