-- uses: _clean_history
WITH active AS (
    SELECT threat_type, count(*) AS n
    FROM _clean_history, (SELECT max(detected_at) AS as_of FROM _clean_history) r
    WHERE epoch_us(detected_at) > epoch_us(as_of) - 86400000000 AND detected_at <= as_of
    GROUP BY threat_type
),
tops AS (
    SELECT source_ip, row_number() OVER (ORDER BY count(*) DESC, source_ip) AS rank
    FROM _clean_history WHERE source_ip IS NOT NULL GROUP BY source_ip
)
SELECT (SELECT count(DISTINCT threat_id) FROM threat_history) AS "totalThreats",
    (SELECT map(list(threat_type), list(n)) FROM active) AS "activeThreatsByType",
    (SELECT list(source_ip ORDER BY rank) FROM tops WHERE rank <= 3) AS "topSourceIPs"
