-- uses: _parsed_logs
SELECT "partition", "offset", action, CAST(CASE WHEN action = 'DENY' THEN 1 ELSE 0 END AS INTEGER) AS failed_attempts
FROM _parsed_logs
