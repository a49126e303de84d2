-- Processed rows after storing the new weather records next to the landed ones.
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
events AS (
    SELECT
        line_id,
        arrival_time,
        line,
        id,
        event_ms,
        magnitude,
        place,
        coords[1] AS longitude,
        coords[2] AS latitude,
        len(coords) AS n_coords,
        'weather_data/' || coalesce(id, 'unknown') || '_'
            || strftime(epoch_ms(event_ms), '%Y-%m-%dT%H-%M-%S') || '.json' AS weather_key,
        strftime(epoch_ms(event_ms), '%Y-%m-%dT%H:%M:%S')
            || CASE WHEN event_ms % 1000 <> 0
                    THEN '.' || lpad(CAST((event_ms % 1000) * 1000 AS VARCHAR), 6, '0') ELSE '' END AS quake_time_text,
        CAST(epoch_ms(event_ms) AS DATE) AS event_date
    FROM parsed
),
enrichable AS (
    SELECT * FROM events WHERE n_coords >= 2 AND event_ms IS NOT NULL AND event_ms <> 0
),
chosen AS (
    SELECT * FROM (
        SELECT
            *,
            row_number() OVER (
                PARTITION BY source, latitude, longitude, request_date
                ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM weather_responses)
    WHERE rn = 1
),
requested AS (
    SELECT
        *,
        CASE WHEN event_date >= DATE '2026-03-30' THEN 'forecast' ELSE 'archive' END AS source
    FROM enrichable
),
looked_up AS (
    SELECT r.*, c.response_id, c.hourly
    FROM requested AS r
    JOIN chosen AS c
      ON r.source = c.source AND r.latitude = c.latitude AND r.longitude = c.longitude
     AND r.event_date = c.request_date
),
entries AS (
    SELECT line_id, unnest(generate_series(1, len(hourly."time"))) AS pos
    FROM looked_up
    WHERE len(hourly."time") > 0
),
distances AS (
    SELECT
        x.line_id,
        x.pos,
        CASE WHEN regexp_full_match(l.hourly."time"[x.pos], '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?')
             THEN coalesce(try_strptime(l.hourly."time"[x.pos], '%Y-%m-%dT%H:%M:%S'),
                           try_strptime(l.hourly."time"[x.pos], '%Y-%m-%dT%H:%M')) END AS entry_time,
        date_trunc('hour', epoch_ms(l.event_ms)) AS event_hour
    FROM entries AS x JOIN looked_up AS l USING (line_id)
),
ranked AS (
    SELECT
        line_id, pos, entry_time,
        abs(epoch_us(entry_time) - epoch_us(event_hour)) AS d,
        row_number() OVER (PARTITION BY line_id
                           ORDER BY abs(epoch_us(entry_time) - epoch_us(event_hour)), pos) AS rn
    FROM distances
    WHERE entry_time IS NOT NULL
      AND abs(epoch_us(entry_time) - epoch_us(event_hour)) < CAST(999 AS BIGINT) * 3600 * 1000000
),
matched AS (
    SELECT
        l.*,
        r.pos - 1 AS match_index,
        r.entry_time AS match_time,
        r.d / 3600000000.0 AS distance_hours,
        r.pos <= least(coalesce(len(l.hourly.temperature_2m), 0),
                       coalesce(len(l.hourly.relative_humidity_2m), 0),
                       coalesce(len(l.hourly.wind_speed_10m), 0)) AS in_bounds,
        l.hourly.temperature_2m[r.pos] AS temperature_2m,
        l.hourly.relative_humidity_2m[r.pos] AS relative_humidity_2m,
        l.hourly.wind_speed_10m[r.pos] AS wind_speed_10m
    FROM looked_up AS l JOIN ranked AS r ON l.line_id = r.line_id AND r.rn = 1
),
enriched_lines AS (
    SELECT * FROM matched
    WHERE weather_key NOT IN (SELECT object_key FROM weather_records)
      AND in_bounds
      AND temperature_2m IS NOT NULL AND relative_humidity_2m IS NOT NULL AND wind_speed_10m IS NOT NULL
),
new_records AS (
    SELECT weather_key, quake_time_text AS quake_time, latitude, longitude,
           temperature_2m, relative_humidity_2m, wind_speed_10m
    FROM (SELECT *, row_number() OVER (PARTITION BY weather_key ORDER BY arrival_time DESC, line_id DESC) AS k
          FROM enriched_lines)
    WHERE k = 1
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
    FROM (SELECT * FROM record_scan
          UNION ALL
          SELECT weather_key, quake_time, latitude, longitude, temperature_2m,
                 relative_humidity_2m, wind_speed_10m FROM new_records) AS all_records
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
SELECT * FROM processed
