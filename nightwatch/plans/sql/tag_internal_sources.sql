-- uses: _parsed_logs
SELECT DISTINCT source_ip, is_internal_ip FROM _parsed_logs
