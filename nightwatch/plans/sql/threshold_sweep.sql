-- uses: _activity
WITH settings AS (
    SELECT * FROM (VALUES (10), (20), (50)) a(brute_force), (VALUES (500), (1000)) b(ddos), (VALUES (10), (100)) c(port_scan)
),
labelled AS (
    SELECT s.*, source_ip,
        CASE WHEN failed_count > brute_force THEN 'BRUTE_FORCE'
             WHEN request_count > ddos AND NOT is_internal_ip THEN 'DDOS_ATTEMPT'
             WHEN destination_port IN (22, 23, 3389) AND failed_count > 10 THEN 'SSH_RDP_ATTACK'
             WHEN hour_of_day < 6 OR hour_of_day > 22 THEN 'OFF_HOURS_ACCESS'
             WHEN request_count > port_scan THEN 'PORT_SCAN' END AS threat_type
    FROM _activity, settings s
)
SELECT brute_force, ddos, port_scan, threat_type, count(*) AS threats, count(DISTINCT source_ip) AS sources
FROM labelled WHERE threat_type IS NOT NULL
GROUP BY ALL
