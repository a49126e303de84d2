-- Completeness magnitude and slope of the counts above it, per month.
WITH events AS (
    SELECT date_trunc('month', make_timestamp(event_ms * 1000))::DATE AS month, round(magnitude::VARCHAR::DECIMAL(18, 8), 1)::DOUBLE AS m
    FROM {{latest_event_version}} WHERE event_ms <> 0 AND magnitude IS NOT NULL
),
common AS (
    SELECT month, m AS complete_from FROM (SELECT month, m, count(*) AS n FROM events GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY n DESC, m) = 1
),
above AS (
    SELECT month, complete_from, count(*) AS events, log10(exp(1)) / (avg(m) - complete_from + 0.05) AS slope
    FROM events JOIN common USING (month) WHERE m >= complete_from GROUP BY month, complete_from
)
SELECT month, complete_from, events, slope, slope / sqrt(events) AS standard_error FROM above
