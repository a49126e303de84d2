-- The 100 most recent distinct located events in the default range.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY quake_time DESC, id ASC NULLS LAST, magnitude ASC NULLS LAST,
                                   latitude ASC, longitude ASC) AS INTEGER) AS rank,
           id, quake_time, latitude, longitude, magnitude
    FROM (SELECT DISTINCT id, quake_time, latitude, longitude, magnitude FROM quake_weather
          WHERE timezone('UTC', quake_time) BETWEEN TIMESTAMP '2026-03-01 12:00:00' AND TIMESTAMP '2026-03-31 12:00:00' AND latitude IS NOT NULL AND longitude IS NOT NULL))
WHERE rank <= 100
