-- Daily mean magnitude over the default range.
SELECT date_trunc('day', timezone('UTC', quake_time)) AS quake_day, avg(magnitude) AS avg_magnitude
FROM quake_weather WHERE timezone('UTC', quake_time) BETWEEN TIMESTAMP '2026-03-01 12:00:00' AND TIMESTAMP '2026-03-31 12:00:00' GROUP BY 1 ORDER BY 1
