-- Every line with its arrival date from the file path and its event date.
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
)
SELECT l.line_id,
       TRY_CAST(strptime(regexp_extract(l.file_path, 'earthquakes/(\d{4}/\d{2}/\d{2})', 1), '%Y/%m/%d') AS DATE) AS ingest_date,
       CAST(epoch_ms(p.event_ms) AS DATE) AS event_date,
       TRY_CAST(strptime(regexp_extract(l.file_path, 'earthquakes/(\d{4}/\d{2}/\d{2})', 1), '%Y/%m/%d') AS DATE)
           > CAST(epoch_ms(p.event_ms) AS DATE) AS late
FROM quake_lines AS l LEFT JOIN parsed AS p USING (line_id)
