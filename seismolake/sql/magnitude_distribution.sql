-- Rows per raw magnitude with a one-decimal label.
SELECT CAST(round(CAST(CAST(magnitude AS VARCHAR) AS DECIMAL(18, 8)), 1) AS DECIMAL(3, 1)) AS magnitude_label,
       count(*) AS quake_count
FROM quake_weather WHERE timezone('UTC', quake_time) BETWEEN TIMESTAMP '2026-03-01 12:00:00' AND TIMESTAMP '2026-03-31 12:00:00' GROUP BY magnitude ORDER BY magnitude ASC NULLS LAST
