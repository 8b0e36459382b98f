-- uses: valid_logs, behavior_profiles
WITH measured AS (
    UNPIVOT (SELECT source_ip, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day,
                 CAST(date_part('hour', window_start AT TIME ZONE 'UTC') AS INTEGER) AS hour,
                 events, failures, distinct_ports, distinct_destinations FROM behavior_profiles)
    ON events, failures, distinct_ports, distinct_destinations INTO NAME measure VALUE amount
),
peaks AS (
    SELECT source_ip, day, measure, max(largest) OVER (
        PARTITION BY source_ip, measure ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
    FROM (SELECT source_ip, day, measure, max(amount) AS largest FROM measured GROUP BY ALL)
),
hours AS (
    SELECT p.*, h.hour, coalesce(m.amount, 0) AS amount
    FROM peaks p CROSS JOIN (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h
    LEFT JOIN measured m USING (source_ip, day, measure, hour) WHERE peak IS NOT NULL
),
runs AS (
    SELECT b.source_ip, b.day, b.measure, b.peak, a.hour AS since, b.hour,
        (SELECT sum(c.amount - c.peak) FROM hours c WHERE c.source_ip = b.source_ip AND c.day = b.day
            AND c.measure = b.measure AND c.hour BETWEEN a.hour AND b.hour) AS excess
    FROM hours b JOIN hours a ON a.source_ip = b.source_ip AND a.day = b.day AND a.measure = b.measure AND a.hour <= b.hour
)
SELECT source_ip, day, measure, (day + to_hours(since)) AT TIME ZONE 'UTC' AS changed_at,
    (day + to_hours(hour)) AT TIME ZONE 'UTC' AS found_at, CAST(peak AS BIGINT) AS peak, CAST(excess AS BIGINT) AS excess
FROM runs WHERE excess > peak + 20
QUALIFY row_number() OVER (PARTITION BY source_ip, day, measure ORDER BY hour, excess DESC, since DESC) = 1
