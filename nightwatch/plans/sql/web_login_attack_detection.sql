-- uses: parse_web_logs
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY source_ip ORDER BY epoch_us("timestamp")
                             RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW) AS failures_5min
    FROM parse_web_logs WHERE "timestamp" IS NOT NULL AND action = 'DENY'
)
SELECT line_id, "timestamp", source_ip, status, failures_5min, 'BRUTE_FORCE' AS threat_type
FROM counted WHERE failures_5min > 10
