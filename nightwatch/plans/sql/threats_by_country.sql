-- uses: _clean_history, _ranges_by_block
WITH numbered AS (
    SELECT *, CASE WHEN regexp_full_match(coalesce(source_ip, ''),
            '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.'
            || '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
        THEN CAST(split_part(source_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(source_ip, '.', 2) AS BIGINT) * 65536
             + CAST(split_part(source_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(source_ip, '.', 4) AS BIGINT) END AS n
    FROM _clean_history
)
SELECT r.country, h.threat_type, count(*) AS threats, count(DISTINCT h.source_ip) AS sources
FROM numbered h LEFT JOIN _ranges_by_block r ON r.block = h.n // 65536 AND h.n BETWEEN r.ip_start AND r.ip_end
GROUP BY ALL
