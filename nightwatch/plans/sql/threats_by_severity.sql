-- uses: _events
SELECT CAST(row_number() OVER (ORDER BY detected_at DESC, source_ip ASC NULLS LAST, threat_type, threat_id) AS INTEGER)
        AS rank,
    'HIGH' AS severity, threat_id, "timestamp", "sourceIp", "threatType", "riskScore", details
FROM _events
WHERE risk_score BETWEEN 70 AND 89
ORDER BY rank
LIMIT 100
