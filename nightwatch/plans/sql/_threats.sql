-- uses: _classified
SELECT "partition", "offset", "timestamp", source_ip, destination_ip, source_port, destination_port, protocol, action,
    bytes, log_level, message, kafka_timestamp, hour_of_day, day_of_week, is_internal_ip, failed_attempts,
    request_count, failed_count, threat_type, risk_score
FROM _classified WHERE threat_type IS NOT NULL
