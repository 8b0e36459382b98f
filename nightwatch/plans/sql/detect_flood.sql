-- uses: valid_logs
WITH rated AS (
    SELECT *, count(*) OVER (PARTITION BY source_ip ORDER BY epoch_us("timestamp")
                             RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW) AS requests_per_min
    FROM valid_logs
)
SELECT "partition", "offset", "timestamp", source_ip, destination_ip, source_port, destination_port, protocol, action,
    bytes, log_level, message, kafka_timestamp, hour_of_day, day_of_week, is_internal_ip, requests_per_min,
    'DDOS_ATTEMPT' AS threat_type
FROM rated WHERE requests_per_min > 500
