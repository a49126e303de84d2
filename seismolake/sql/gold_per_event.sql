-- The latest version of every event with the weather stored under that event's own key.
SELECT e.id, e.latitude, e.longitude, e.quake_time, e.quake_date, e.magnitude, e.location,
       w.weather_time, w.weather_date, w.temperature_2m, w.relative_humidity_2m, w.wind_speed_10m
FROM {{latest_event_version}} AS v
JOIN {{transformable_events}} AS e USING (line_id)
JOIN {{weather_keys}} AS k USING (line_id)
JOIN {{weather_normalize}} AS w ON w.object_key = k.weather_key
