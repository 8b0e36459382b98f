-- uses: _source_countries
WITH located AS (
    SELECT v.*, c.country FROM valid_logs v JOIN _source_countries c ON c.source_ip = v.source_ip
    WHERE c.country IS NOT NULL AND v.destination_ip IS NOT NULL
),
shares AS (
    SELECT destination_ip, country,
        count(*) / sum(count(*)) OVER (PARTITION BY destination_ip) AS share
    FROM located GROUP BY destination_ip, country
)
SELECT l."partition", l."offset", l."timestamp", l.source_ip, l.destination_ip, l.country, s.share,
    'GEO_ANOMALY' AS threat_type
FROM located l JOIN shares s ON s.destination_ip = l.destination_ip AND s.country = l.country
WHERE s.share < 0.01
