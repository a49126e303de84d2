-- Non-null temperature and magnitude pairs, hottest first.
SELECT temperature_2m, magnitude FROM quake_weather
WHERE timezone('UTC', quake_time) BETWEEN TIMESTAMP '2026-03-01 12:00:00' AND TIMESTAMP '2026-03-31 12:00:00' AND temperature_2m IS NOT NULL AND magnitude IS NOT NULL
ORDER BY temperature_2m DESC
