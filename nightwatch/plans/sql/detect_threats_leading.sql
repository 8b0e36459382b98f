-- uses: valid_logs
WITH act AS (
    SELECT *,
        CAST(CASE WHEN action = 'DENY' THEN 1 ELSE 0 END AS INTEGER) AS failed_attempts,
        count(*) OVER w AS request_count,
        CAST(coalesce(sum(CASE WHEN action = 'DENY' THEN 1 ELSE 0 END) OVER w, 0) AS BIGINT) AS failed_count
    FROM valid_logs
    WINDOW w AS (PARTITION BY source_ip ORDER BY epoch_us("timestamp") RANGE BETWEEN CURRENT ROW AND 300000000 FOLLOWING)
),
cls AS (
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
    FROM act
)
SELECT "partition", "offset", "timestamp", source_ip, destination_ip, source_port, destination_port, protocol, action,
    bytes, log_level, message, kafka_timestamp, hour_of_day, day_of_week, is_internal_ip, failed_attempts,
    request_count, failed_count, threat_type, risk_score
FROM cls WHERE threat_type IS NOT NULL
