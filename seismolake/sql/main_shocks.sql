-- The strongest earlier event within whose reach in space and time each event lies.
WITH events AS (
    SELECT id, event_ms, magnitude, radians(longitude) AS lon, radians(latitude) AS lat
    FROM {{latest_event_version}}
    WHERE event_ms IS NOT NULL AND magnitude IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
),
pairs AS (
    SELECT b.id, a.id AS main_id, row_number() OVER (PARTITION BY b.id ORDER BY a.magnitude DESC, a.event_ms, a.id) AS k
    FROM events AS a JOIN events AS b ON a.magnitude > b.magnitude AND a.event_ms < b.event_ms
    WHERE b.event_ms - a.event_ms <= 86400000 * CASE WHEN a.magnitude >= 6.5 THEN pow(10, 0.032 * a.magnitude + 2.7389)
                                                     ELSE pow(10, 0.5409 * a.magnitude - 0.547) END
      AND 2 * 6371 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))))
          <= pow(10, 0.1238 * a.magnitude + 0.983)
)
SELECT e.id, e.event_ms, e.magnitude, p.main_id
FROM events AS e LEFT JOIN pairs AS p ON p.id = e.id AND p.k = 1
