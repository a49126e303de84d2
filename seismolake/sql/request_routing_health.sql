-- Per request date: forecast and archive requests and how many a landed response answers.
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
)
, requests AS (
    SELECT DISTINCT CASE WHEN event_date >= DATE '2026-03-30' THEN 'forecast' ELSE 'archive' END AS source,
           latitude, longitude, event_date AS request_date
    FROM enrichable),
answered AS (
    SELECT r.*, EXISTS (SELECT 1 FROM weather_responses AS w
                        WHERE w.source = r.source AND w.latitude = r.latitude
                          AND w.longitude = r.longitude AND w.request_date = r.request_date) AS ok
    FROM requests AS r)
SELECT request_date,
       count(*) FILTER (WHERE source = 'forecast') AS forecast_requests,
       count(*) FILTER (WHERE source = 'forecast' AND ok) AS forecast_answered,
       count(*) FILTER (WHERE source = 'archive') AS archive_requests,
       count(*) FILTER (WHERE source = 'archive' AND ok) AS archive_answered
FROM answered GROUP BY request_date
