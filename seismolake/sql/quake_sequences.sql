-- Sequences of events of which each lies within 10 km and 24 hours of another.
WITH RECURSIVE events AS MATERIALIZED (
    SELECT id, event_ms, magnitude, radians(longitude) AS lon, radians(latitude) AS lat
    FROM {{latest_event_version}}
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND event_ms <> 0
),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b
    FROM events AS a JOIN events AS b ON b.event_ms BETWEEN a.event_ms - 86400000 AND a.event_ms + 86400000
    WHERE 2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 10
),
reached AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reached AS r JOIN links AS l ON r.b = l.a
),
members AS (
    SELECT r.root, e.*
    FROM events AS e JOIN (SELECT a AS id, min(b) AS root FROM reached GROUP BY a) AS r USING (id)
)
SELECT arg_min(id, (event_ms, id)) AS first_id, count(*) AS events, min(event_ms) AS start_ms, max(event_ms) AS end_ms,
       max(magnitude) AS largest_magnitude,
       arg_min(id, (-magnitude, event_ms, id)) FILTER (WHERE magnitude IS NOT NULL) AS largest_id
FROM members
GROUP BY root
