-- uses: _activity
SELECT *,
    CASE
        WHEN failed_count > 50 THEN 'BRUTE_FORCE'
        WHEN request_count > 1000 AND NOT is_internal_ip THEN 'DDOS_ATTEMPT'
        WHEN destination_port IN (22, 23, 3389) AND failed_count > 10 THEN 'SSH_RDP_ATTACK'
        WHEN hour_of_day < 6 OR hour_of_day > 22 THEN 'OFF_HOURS_ACCESS'
        WHEN request_count > 100 THEN 'PORT_SCAN'
    END AS threat_type,
    CAST(least(100,
        CASE WHEN failed_count > 100 THEN 80 WHEN failed_count > 50 THEN 60 WHEN failed_count > 10 THEN 30 ELSE 0 END
        + CASE WHEN request_count > 1000 THEN 50 WHEN request_count > 100 THEN 25 ELSE 0 END
        + CASE WHEN is_internal_ip THEN 0 ELSE 20 END) AS INTEGER) AS risk_score
FROM _activity
