-- uses: valid_logs, _distinct_ports, _pair_failures
WITH scans AS (SELECT source_ip, "timestamp" AS at FROM _distinct_ports WHERE unique_ports > 10),
attacks AS (SELECT source_ip, destination_ip, "timestamp" AS at FROM _pair_failures WHERE failures_5min > 20),
chains AS (
    SELECT v."partition", v."offset", v."timestamp", v.source_ip, v.destination_ip, v.destination_port,
        max(a.at) AS attack_at
    FROM valid_logs v JOIN attacks a USING (source_ip, destination_ip) JOIN scans s USING (source_ip)
    WHERE v.action = 'ALLOW' AND s.at < a.at AND a.at < v."timestamp" AND v."timestamp" - s.at <= INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT "partition", "offset", "timestamp", source_ip, destination_ip, destination_port,
    (SELECT max(s.at) FROM scans s WHERE s.source_ip = c.source_ip AND s.at < c.attack_at) AS scan_at, attack_at
FROM chains c
