-- uses: _pair_failures, _distinct_ports
WITH rate AS (
    SELECT *, count(*) OVER (PARTITION BY source_ip ORDER BY epoch_us("timestamp")
                             RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW) AS rpm
    FROM valid_logs
)
SELECT "partition", "offset", 'brute_force' AS rule, "timestamp", source_ip, destination_ip, destination_port,
    failures_5min AS metric, 'BRUTE_FORCE' AS threat_type
FROM _pair_failures WHERE failures_5min > 20
UNION ALL
SELECT "partition", "offset", 'port_scan', "timestamp", source_ip, destination_ip, destination_port, unique_ports,
    'PORT_SCAN'
FROM _distinct_ports WHERE unique_ports > 10
UNION ALL
SELECT "partition", "offset", 'flood', "timestamp", source_ip, destination_ip, destination_port, rpm, 'DDOS_ATTEMPT'
FROM rate WHERE rpm > 500
