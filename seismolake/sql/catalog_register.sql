-- Processed rows per date partition of the registered table.
WITH classified AS (
    SELECT
        l.line_id,
        l.file_path,
        l.arrival_time,
        l.line,
        CASE
            WHEN regexp_full_match(coalesce(l.line, ''), '[\s\x{FEFF}]*') THEN 'blank'
            WHEN NOT coalesce(json_valid(l.line), false) THEN 'not_object'
            WHEN json_type(l.line) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(l.line, '$.id'), 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'wrong_type'
            WHEN coalesce(json_type(l.line, '$.properties.time'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'wrong_type'
            WHEN coalesce(json_type(l.line, '$.properties.mag'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'wrong_type'
            WHEN coalesce(json_type(l.line, '$.geometry.coordinates'), 'NULL') NOT IN ('NULL', 'ARRAY') THEN 'wrong_type'
            WHEN json_type(l.line, '$.geometry.coordinates') = 'ARRAY'
                 AND len(list_filter(json_type(l.line, '$.geometry.coordinates[*]'),
                                     lambda t: t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) > 0 THEN 'wrong_type'
        END AS reason
    FROM quake_lines AS l
),
parsed AS (
    SELECT
        line_id,
        file_path,
        arrival_time,
        line,
        CASE WHEN reason IS NULL THEN json_extract_string(line, '$.id') END AS id,
        CASE WHEN reason IS NULL THEN CAST(json_extract(line, '$.properties.time') AS BIGINT) END AS event_ms,
        CASE WHEN reason IS NULL THEN CAST(json_extract(line, '$.properties.mag') AS DOUBLE) END AS magnitude,
        CASE WHEN reason IS NULL THEN json_extract_string(line, '$.properties.place') END AS place,
        CASE WHEN reason IS NULL THEN CAST(json_extract(line, '$.geometry.coordinates') AS DOUBLE[]) END AS coords
    FROM classified
    WHERE reason IS NULL
),
transformable AS (
    SELECT
        line_id,
        id,
        CAST(round(CAST(CAST(coords[2] AS VARCHAR) AS DECIMAL(18, 8)), 2) AS DOUBLE) AS latitude,
        CAST(round(CAST(CAST(coords[1] AS VARCHAR) AS DECIMAL(18, 8)), 2) AS DOUBLE) AS longitude,
        date_trunc('second', epoch_ms(event_ms)) AS quake_time,
        CAST(date_trunc('second', epoch_ms(event_ms)) AS DATE) AS quake_date,
        magnitude,
        place AS location
    FROM parsed
    WHERE coords IS NOT NULL AND event_ms IS NOT NULL
),
record_scan AS (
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
),
processed AS (
    SELECT
        e.id, e.latitude, e.longitude, e.quake_time, e.magnitude, e.location,
        w.weather_latitude, w.weather_longitude, w.weather_time, w.weather_date,
        w.temperature_2m, w.relative_humidity_2m, w.wind_speed_10m, e.quake_date
    FROM transformable AS e
    JOIN weather_norm AS w
      ON e.latitude = w.weather_latitude
     AND e.longitude = w.weather_longitude
     AND e.quake_date = w.weather_date
)
SELECT quake_date, count(*) AS rows FROM processed GROUP BY quake_date
