-- Enrichable lines per arrival date that a run of the newest day leaves without a stored record.
WITH store AS (SELECT object_key AS stored_key FROM weather_records UNION SELECT weather_key FROM {{enrich_latest_day}})
SELECT a.ingest_date, count(*) AS lines, count_if(s.stored_key IS NULL) AS backlog_lines,
       count_if(s.stored_key IS NULL AND o.outcome = 'enriched') AS answerable_lines
FROM {{enrichable_events}} AS e
JOIN {{arrival_partition}} AS a USING (line_id)
JOIN {{enrich_outcomes}} AS o USING (line_id)
LEFT JOIN {{weather_keys}} AS k USING (line_id)
LEFT JOIN store AS s ON s.stored_key = k.weather_key
GROUP BY a.ingest_date
