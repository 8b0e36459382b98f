-- uses: _distinct_ports
SELECT "partition", "offset", "timestamp", source_ip, destination_ip, source_port, destination_port, protocol, action,
    bytes, log_level, message, kafka_timestamp, hour_of_day, day_of_week, is_internal_ip, unique_ports,
    'PORT_SCAN' AS threat_type
FROM _distinct_ports WHERE unique_ports > 10
