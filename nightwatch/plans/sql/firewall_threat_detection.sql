-- uses: parse_firewall_logs
WITH lines AS (
    SELECT *,
        CAST(((epoch_us("timestamp") % 86400000000 + 86400000000) % 86400000000) // 3600000000 AS INTEGER) AS hour_of_day,
        coalesce(
            regexp_matches(rtrim(source_ip, '.'), '^([0-9]+)\.([0-9]+)\.[^.]*\.[^.]*$')
            AND (try_cast(regexp_extract(rtrim(source_ip, '.'), '^([0-9]+)\.', 1) AS HUGEINT) = 10
                OR (try_cast(regexp_extract(rtrim(source_ip, '.'), '^([0-9]+)\.', 1) AS HUGEINT) = 172
                    AND try_cast(regexp_extract(rtrim(source_ip, '.'), '^[0-9]+\.([0-9]+)\.', 1) AS HUGEINT) BETWEEN 16 AND 31)
                OR (try_cast(regexp_extract(rtrim(source_ip, '.'), '^([0-9]+)\.', 1) AS HUGEINT) = 192
                    AND try_cast(regexp_extract(rtrim(source_ip, '.'), '^[0-9]+\.([0-9]+)\.', 1) AS HUGEINT) = 168)),
            false) AS is_internal_ip
    FROM parse_firewall_logs WHERE source_ip <> 'unknown'
),
counted AS (
    SELECT *, count(*) OVER w AS request_count,
        CAST(coalesce(sum(CASE WHEN action = 'DENY' THEN 1 ELSE 0 END) OVER w, 0) AS BIGINT) AS failed_count
    FROM lines
    WINDOW w AS (PARTITION BY source_ip ORDER BY epoch_us("timestamp") RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW)
),
labelled AS (
    SELECT *,
        CASE WHEN failed_count > 50 THEN 'BRUTE_FORCE'
             WHEN request_count > 1000 AND NOT is_internal_ip THEN 'DDOS_ATTEMPT'
             WHEN hour_of_day < 6 OR hour_of_day > 22 THEN 'OFF_HOURS_ACCESS'
             WHEN request_count > 100 THEN 'PORT_SCAN' END AS threat_type,
        CAST(least(100,
            CASE WHEN failed_count > 100 THEN 80 WHEN failed_count > 50 THEN 60 WHEN failed_count > 10 THEN 30 ELSE 0 END
            + CASE WHEN request_count > 1000 THEN 50 WHEN request_count > 100 THEN 25 ELSE 0 END
            + CASE WHEN is_internal_ip THEN 0 ELSE 20 END) AS INTEGER) AS risk_score
    FROM counted
)
SELECT line_id, "timestamp", source_ip, action, is_internal_ip, request_count, failed_count, threat_type, risk_score
FROM labelled WHERE threat_type IS NOT NULL
