-- uses: _clean_history, _threat_details
SELECT * FROM _clean_history
WHERE threat_id NOT IN (SELECT -1 - ("partition" * 281474976710656 + "offset") FROM _threat_details)
UNION ALL
SELECT -1 - ("partition" * 281474976710656 + "offset") AS threat_id, "timestamp" AS detected_at, source_ip,
    destination_ip, threat_type, risk_score, details, 'classifier' AS detector
FROM _threat_details
