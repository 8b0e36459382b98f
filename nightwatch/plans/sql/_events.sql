-- uses: _clean_history
SELECT threat_id, detected_at, source_ip, threat_type, risk_score,
    strftime(detected_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS "timestamp",
    source_ip AS "sourceIp", threat_type AS "threatType", risk_score AS "riskScore", details
FROM _clean_history
