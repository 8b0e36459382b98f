-- uses: _clean_history
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, source_ip) AS INTEGER) AS rank, source_ip, count(*) AS threats
FROM _clean_history WHERE source_ip IS NOT NULL
GROUP BY source_ip
ORDER BY rank
LIMIT 3
