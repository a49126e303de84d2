-- Rows and mean magnitude per day over all gold rows.
SELECT date_trunc('day', timezone('UTC', quake_time)) AS quake_day, count(*) AS rows, avg(magnitude) AS avg_magnitude
FROM quake_weather GROUP BY 1 ORDER BY 1
