-- Pearson coefficient and least-squares line of magnitude on temperature.
WITH p AS (
    SELECT temperature_2m AS x, magnitude AS y FROM quake_weather
    WHERE timezone('UTC', quake_time) BETWEEN TIMESTAMP '2026-03-01 12:00:00' AND TIMESTAMP '2026-03-31 12:00:00' AND temperature_2m IS NOT NULL AND magnitude IS NOT NULL),
s AS (SELECT count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy, avg(x) AS mx, avg(y) AS my FROM p)
SELECT n AS pairs,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS pearson_r,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept
FROM s
