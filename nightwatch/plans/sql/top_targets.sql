-- uses: _threats
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, destination_ip) AS INTEGER) AS rank, destination_ip,
    count(*) AS threats, count(DISTINCT source_ip) AS sources, max(risk_score) AS max_score
FROM _threats WHERE destination_ip IS NOT NULL
GROUP BY destination_ip
ORDER BY rank
LIMIT 10
