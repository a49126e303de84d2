-- How much warmer the hour of an event is than its day at the same place, over all events.
WITH matched AS (
    SELECT m.line_id, m.match_index, make_timestamp(v.event_ms * 1000)::DATE AS day, r.hourly
    FROM {{nearest_hour_match}} AS m
    JOIN {{latest_event_version}} AS v USING (line_id)
    JOIN weather_responses AS r USING (response_id)
),
days AS (
    SELECT line_id, avg(t) AS day_mean
    FROM (SELECT line_id, day, unnest(hourly.time) AS hour_text, unnest(hourly.temperature_2m) AS t FROM matched)
    WHERE regexp_full_match(hour_text, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?') AND try_cast(hour_text AS TIMESTAMP)::DATE = day AND NOT isnan(t)
    GROUP BY line_id
),
differences AS (
    SELECT hourly.temperature_2m[match_index + 1] - day_mean AS d
    FROM matched JOIN days USING (line_id)
    WHERE NOT isnan(hourly.temperature_2m[match_index + 1])
)
SELECT count(d) AS events, avg(d) AS mean_difference, stddev_samp(d) / sqrt(count(d)) AS standard_error FROM differences
