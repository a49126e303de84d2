-- Rows, distinct keys and duplicate key groups per gold date.
WITH k AS (SELECT quake_date, id, quake_time, count(*) AS n FROM quake_weather GROUP BY quake_date, id, quake_time)
SELECT quake_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS duplicate_groups
FROM k GROUP BY quake_date
