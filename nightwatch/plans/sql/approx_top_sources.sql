-- uses: valid_logs
WITH counts AS (
    SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, source_ip, count(*) AS est_events
    FROM valid_logs GROUP BY ALL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY est_events DESC, source_ip) AS INTEGER) AS rank,
    source_ip, est_events
FROM counts
QUALIFY rank <= 10
