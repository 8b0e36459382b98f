-- uses: valid_logs
WITH denied AS (
    SELECT *, count(*) OVER (PARTITION BY source_ip ORDER BY epoch_us("timestamp")
                             RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW) AS failures_5min
    FROM valid_logs WHERE action = 'DENY'
)
SELECT "partition", "offset", "timestamp", source_ip, destination_ip, source_port, destination_port, protocol, action,
    bytes, log_level, message, kafka_timestamp, hour_of_day, day_of_week, is_internal_ip, failures_5min,
    'BRUTE_FORCE' AS threat_type
FROM denied WHERE failures_5min > 10
