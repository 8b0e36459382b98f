-- uses: _classified
SELECT "partition", "offset", failed_count, request_count, destination_port, hour_of_day, is_internal_ip, threat_type
FROM _classified
