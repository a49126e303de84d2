-- Located gold rows in the default range.
SELECT latitude, longitude, magnitude, quake_time FROM quake_weather
WHERE timezone('UTC', quake_time) BETWEEN TIMESTAMP '2026-03-01 12:00:00' AND TIMESTAMP '2026-03-31 12:00:00' AND latitude IS NOT NULL AND longitude IS NOT NULL
