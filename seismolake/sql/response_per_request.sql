-- The chosen response of every request key and how many responses share it.
SELECT source, latitude, longitude, request_date, response_id, responses FROM (
    SELECT *,
           row_number() OVER (PARTITION BY source, latitude, longitude, request_date
                              ORDER BY fetched_at DESC, response_id DESC) AS rn,
           count(*) OVER (PARTITION BY source, latitude, longitude, request_date) AS responses
    FROM weather_responses)
WHERE rn = 1
