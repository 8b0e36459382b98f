-- uses: _threats
SELECT *, printf('%s: failed_count=%d request_count=%d', lower(replace(threat_type, '_', ' ')), failed_count,
        request_count) AS details
FROM _threats
