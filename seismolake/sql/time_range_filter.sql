-- Gold rows of the 30 days ending 2026-03-31 12:00:00 UTC, both bounds inclusive.
SELECT id, latitude, longitude, quake_time, quake_date, magnitude, location, weather_time, weather_date, temperature_2m, relative_humidity_2m, wind_speed_10m FROM quake_weather WHERE timezone('UTC', quake_time) BETWEEN TIMESTAMP '2026-03-01 12:00:00' AND TIMESTAMP '2026-03-31 12:00:00'
