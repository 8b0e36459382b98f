-- uses: _classified, _pair_failures, _distinct_ports
WITH rate AS (
    SELECT "partition", "offset", count(*) OVER (PARTITION BY source_ip ORDER BY epoch_us("timestamp")
                                                 RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW) AS rpm
    FROM valid_logs
),
counts AS (SELECT source_ip, count(*) AS n FROM valid_logs GROUP BY source_ip),
hits AS (
    SELECT c."partition", c."offset", c.source_ip, c."timestamp", c.threat_type, c.risk_score,
        list_sort(list_filter([
            CASE WHEN c.threat_type IS NOT NULL THEN 'classifier' END,
            CASE WHEN p.failures_5min > 20 THEN 'brute_force' END,
            CASE WHEN d.unique_ports > 10 THEN 'port_scan' END,
            CASE WHEN r.rpm > 500 THEN 'flood' END,
            CASE WHEN c.action = 'DENY' AND c.failed_count > 10 THEN 'login_bursts' END,
            CASE WHEN d.unique_ports > 100 THEN 'wide_scan' END,
            CASE WHEN n.n <= 5
                  AND (epoch_us(c."timestamp") % 86400000000 + 86400000000) % 86400000000 >= 7200000000
                  AND (epoch_us(c."timestamp") % 86400000000 + 86400000000) % 86400000000 < 14400000000
                 THEN 'rare_night' END
        ], lambda x: x IS NOT NULL)) AS rules
    FROM _classified c
    JOIN _distinct_ports d ON d."partition" = c."partition" AND d."offset" = c."offset"
    JOIN rate r ON r."partition" = c."partition" AND r."offset" = c."offset"
    JOIN counts n ON n.source_ip = c.source_ip
    LEFT JOIN _pair_failures p ON p."partition" = c."partition" AND p."offset" = c."offset"
)
SELECT "partition", "offset", source_ip, "timestamp", rules, threat_type,
    CASE WHEN threat_type IS NOT NULL THEN risk_score END AS risk_score
FROM hits WHERE len(rules) > 0
