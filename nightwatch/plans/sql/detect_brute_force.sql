-- uses: _pair_failures
SELECT "partition", "offset", "timestamp", source_ip, destination_ip, source_port, destination_port, protocol, action,
    bytes, log_level, message, kafka_timestamp, hour_of_day, day_of_week, is_internal_ip, failures_5min,
    'BRUTE_FORCE' AS threat_type
FROM _pair_failures WHERE failures_5min > 20
