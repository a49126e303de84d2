-- Series length, readable times, shortest measure, null readings and order per response.
WITH r AS (
    SELECT response_id, hourly,
           list_filter(
               list_transform(coalesce(hourly."time", []),
                   lambda t: CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?')
                                  THEN coalesce(try_strptime(t, '%Y-%m-%dT%H:%M:%S'), try_strptime(t, '%Y-%m-%dT%H:%M')) END),
               lambda x: x IS NOT NULL) AS p
    FROM weather_responses)
SELECT response_id,
       CAST(coalesce(len(hourly."time"), 0) AS INTEGER) AS entries,
       CAST(len(p) AS INTEGER) AS readable_times,
       CAST(least(coalesce(len(hourly.temperature_2m), 0), coalesce(len(hourly.relative_humidity_2m), 0),
                  coalesce(len(hourly.wind_speed_10m), 0)) AS INTEGER) AS shortest_measure,
       CAST(coalesce(len(list_filter(hourly.temperature_2m, lambda x: x IS NULL)), 0)
            + coalesce(len(list_filter(hourly.relative_humidity_2m, lambda x: x IS NULL)), 0)
            + coalesce(len(list_filter(hourly.wind_speed_10m, lambda x: x IS NULL)), 0) AS INTEGER) AS null_readings,
       CASE WHEN len(p) >= 2
            THEN len(list_filter(list_zip(p[2:], p[:len(p) - 1]), lambda z: z[1] > z[2])) = len(p) - 1 END AS ascending
FROM r
