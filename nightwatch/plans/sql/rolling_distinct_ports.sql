-- uses: _distinct_ports
SELECT "partition", "offset", source_ip, "timestamp", unique_ports FROM _distinct_ports
