-- uses: valid_logs
SELECT source_ip, count(*) AS events, count(*) FILTER (WHERE action = 'DENY') AS failures,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(DISTINCT destination_ip) AS destinations,
    bool_or(is_internal_ip) AS is_internal_ip
FROM valid_logs GROUP BY source_ip
