-- uses: _threats
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, threat_type,
    CASE WHEN risk_score BETWEEN 0 AND 39 THEN 'LOW' WHEN risk_score BETWEEN 40 AND 69 THEN 'MEDIUM'
         WHEN risk_score BETWEEN 70 AND 89 THEN 'HIGH' WHEN risk_score BETWEEN 90 AND 100 THEN 'CRITICAL' END AS severity,
    count(*) AS threats, count(DISTINCT source_ip) AS sources, count(*) FILTER (WHERE NOT is_internal_ip) AS external
FROM _threats
GROUP BY ALL
