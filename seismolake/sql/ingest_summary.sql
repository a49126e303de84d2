-- Status and number of ingested features per feed poll.
SELECT poll_id,
       CAST(CASE WHEN http_status <> 200 OR NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 500
                 WHEN coalesce(json_array_length(body, '$.features'), 0) = 0 OR json_type(body, '$.features') <> 'ARRAY' THEN 204
                 ELSE 200 END AS INTEGER) AS status,
       CAST(CASE WHEN http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                      AND json_type(body, '$.features') = 'ARRAY'
                 THEN json_array_length(body, '$.features') ELSE 0 END AS BIGINT) AS ingested
FROM quake_feed
