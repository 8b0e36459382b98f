-- uses: _threat_details
SELECT "partition" || '-' || "offset" AS doc_id, 'security-threats' AS index,
    json_object('timestamp', strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'), 'sourceIp', source_ip,
        'threatType', threat_type, 'riskScore', risk_score, 'details', details)::VARCHAR AS source
FROM _threat_details
