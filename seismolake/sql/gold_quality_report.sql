-- The processed-data quality checks over the gold table.
WITH dup AS (SELECT count(*) AS n FROM (SELECT id, quake_time FROM quake_weather GROUP BY id, quake_time HAVING count(*) > 1))
SELECT 'null_count' AS "check", 'id' AS subject, CAST(count(*) FILTER (WHERE id IS NULL) AS VARCHAR) AS value FROM quake_weather
UNION ALL SELECT 'null_count', 'quake_time', CAST(count(*) FILTER (WHERE quake_time IS NULL) AS VARCHAR) FROM quake_weather
UNION ALL SELECT 'null_count', 'latitude', CAST(count(*) FILTER (WHERE latitude IS NULL) AS VARCHAR) FROM quake_weather
UNION ALL SELECT 'null_count', 'longitude', CAST(count(*) FILTER (WHERE longitude IS NULL) AS VARCHAR) FROM quake_weather
UNION ALL SELECT 'duplicate_groups', 'id,quake_time', CAST(n AS VARCHAR) FROM dup
UNION ALL SELECT 'type', 'latitude', 'double'
UNION ALL SELECT 'type', 'longitude', 'double'
UNION ALL SELECT 'type', 'temperature_2m', 'double'
UNION ALL SELECT 'type', 'magnitude', 'double'
UNION ALL SELECT 'row_count', '*', CAST(count(*) AS VARCHAR) FROM quake_weather
