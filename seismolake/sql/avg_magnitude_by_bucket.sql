-- Rows and mean magnitude per 7-day bucket aligned to the epoch.
SELECT make_timestamp((epoch_us(quake_time) // 604800000000) * 604800000000) AS bucket_start,
       count(*) AS rows, avg(magnitude) AS avg_magnitude
FROM quake_weather WHERE timezone('UTC', quake_time) BETWEEN TIMESTAMP '2026-03-01 12:00:00' AND TIMESTAMP '2026-03-31 12:00:00' GROUP BY 1 ORDER BY 1
