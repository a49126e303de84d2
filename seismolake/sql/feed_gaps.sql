-- Stretches between the first and the last poll window that no successful poll covers.
WITH windows AS (
    SELECT try_strptime(window_start, '%Y-%m-%dT%H:%M:%S') AS s, try_strptime(window_end, '%Y-%m-%dT%H:%M:%S') AS e, status
    FROM quake_feed JOIN {{ingest_summary}} USING (poll_id)
    WHERE regexp_full_match(window_start, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND regexp_full_match(window_end, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
),
good AS (SELECT * FROM windows WHERE s < e),
covered AS (
    SELECT s, e FROM good WHERE status <> 500
    UNION ALL SELECT min(s), min(s) FROM good
    UNION ALL SELECT max(e), max(e) FROM good
),
reached AS (SELECT s, max(e) OVER (ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r FROM covered)
SELECT
    r::TIMESTAMPTZ AS gap_start,
    s::TIMESTAMPTZ AS gap_end,
    date_diff('second', r, s) AS seconds,
    (SELECT count(*) FROM good AS f WHERE f.status = 500 AND f.s < reached.s AND f.e > reached.r) AS failed_polls
FROM reached WHERE r < s
