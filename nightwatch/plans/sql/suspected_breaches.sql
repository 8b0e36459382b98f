-- uses: valid_logs
WITH counted AS (
    SELECT *, count(*) FILTER (WHERE action = 'DENY') OVER (
        PARTITION BY source_ip, destination_ip ORDER BY epoch_us("timestamp")
        RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW) AS failures_before
    FROM valid_logs WHERE destination_ip IS NOT NULL
)
SELECT "partition", "offset", "timestamp", source_ip, destination_ip, destination_port, failures_before
FROM counted WHERE action = 'ALLOW' AND failures_before > 20
