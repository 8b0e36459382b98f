-- uses: _classified
SELECT "partition", "offset", failed_count, request_count, is_internal_ip, risk_score FROM _classified
