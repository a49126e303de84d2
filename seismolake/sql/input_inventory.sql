-- Distinct stored keys, event files of the chosen arrival day and that day.
WITH d AS (
    SELECT file_path, CAST(strptime(regexp_extract(file_path, 'earthquakes/(\d{4}/\d{2}/\d{2})', 1), '%Y/%m/%d') AS DATE) AS day
    FROM quake_lines
    WHERE starts_with(file_path, 'earthquakes/2026/03/31/') OR starts_with(file_path, 'earthquakes/2026/03/30/')),
c AS (SELECT max(day) AS chosen_date FROM d)
SELECT (SELECT count(DISTINCT object_key) FROM weather_records) AS existing_keys,
       (SELECT count(DISTINCT file_path) FROM d, c WHERE d.day = c.chosen_date) AS event_files,
       (SELECT chosen_date FROM c) AS chosen_date
