-- uses: _events
SELECT threat_id, "timestamp", "sourceIp", "threatType", "riskScore", details,
    json_object('timestamp', "timestamp", 'sourceIp', "sourceIp", 'threatType', "threatType",
                'riskScore', "riskScore", 'details', details)::VARCHAR AS json
FROM _events
