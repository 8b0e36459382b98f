SELECT threat_id, detected_at, source_ip, destination_ip,
    regexp_replace(upper(regexp_replace(threat_type, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g') AS threat_type,
    risk_score, details, detector
FROM threat_history
QUALIFY row_number() OVER (PARTITION BY threat_id ORDER BY detected_at) = 1
