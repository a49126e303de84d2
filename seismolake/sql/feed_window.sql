-- Feed features whose event time lies in the 24 hours ending at the clock.
WITH ok AS (
    SELECT poll_id, body FROM quake_feed
    WHERE http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.features') = 'ARRAY'),
f AS (SELECT poll_id, unnest(generate_series(0, CAST(json_array_length(body, '$.features') AS BIGINT) - 1)) AS position, body FROM ok),
e AS (SELECT poll_id, position, json_extract(body, '$.features[' || position || ']') AS feature FROM f)
SELECT poll_id, CAST(position AS INTEGER) AS position, json_extract_string(feature, '$.id') AS feature_id,
       CAST(json_extract(feature, '$.properties.time') AS BIGINT) AS event_ms
FROM e
WHERE json_type(feature, '$.properties.time') IN ('BIGINT', 'UBIGINT')
  AND CAST(json_extract(feature, '$.properties.time') AS BIGINT)
      BETWEEN epoch_ms(TIMESTAMP '2026-03-30 12:00:00') AND epoch_ms(TIMESTAMP '2026-03-31 12:00:00')
