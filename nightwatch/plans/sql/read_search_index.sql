SELECT threat_id, strftime(detected_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS "timestamp",
    source_ip AS "sourceIp", threat_type AS "threatType", risk_score AS "riskScore", details
FROM threat_history
QUALIFY row_number() OVER (PARTITION BY threat_id ORDER BY detected_at) = 1
