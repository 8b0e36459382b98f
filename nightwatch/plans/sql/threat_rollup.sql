-- uses: _threats
SELECT CASE grouping(threat_type, is_internal_ip) WHEN 0 THEN 'detail' WHEN 1 THEN 'type' ELSE 'total' END AS level,
    threat_type, is_internal_ip, count(*) AS threats, CAST(sum(risk_score) AS BIGINT) AS score_sum
FROM _threats
GROUP BY ROLLUP (threat_type, is_internal_ip)
