-- One row per earthquake; lines that name a common id, directly or through others, report the same one.
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT t.*, l.arrival_time,
           list_distinct([t.id] || list_filter(string_split(CASE WHEN json_type(l.line, '$.properties.ids') = 'VARCHAR'
               THEN json_extract_string(l.line, '$.properties.ids') ELSE '' END, ','), lambda piece: piece <> '')) AS named
    FROM {{tolerant_line_parse}} AS t JOIN quake_lines AS l USING (line_id)
    WHERE t.id IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT id AS a, unnest(named) AS b FROM lines
),
both_ways AS MATERIALIZED (
    SELECT a, b FROM links UNION SELECT b, a FROM links
),
reached AS (
    SELECT a, b FROM both_ways
    UNION
    SELECT r.a, w.b FROM reached AS r JOIN both_ways AS w ON r.b = w.a
),
roots AS (
    SELECT a AS id, min(b) AS root FROM reached GROUP BY a
),
ranked AS (
    SELECT l.*, r.root, count(*) OVER (PARTITION BY r.root) AS lines,
           row_number() OVER (PARTITION BY r.root ORDER BY l.arrival_time DESC, l.line_id DESC) AS k
    FROM lines AS l JOIN roots AS r USING (id)
)
SELECT id, event_ms, magnitude, place, longitude, latitude,
       (SELECT count(*) FROM roots AS r WHERE r.root = ranked.root) AS ids, lines
FROM ranked
WHERE k = 1
