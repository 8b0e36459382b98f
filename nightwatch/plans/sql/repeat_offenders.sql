-- uses: _threats, _clean_history
WITH now AS (SELECT source_ip, count(*) AS new_threats FROM _threats GROUP BY source_ip),
past AS (
    SELECT source_ip, count(*) AS past_threats, list_sort(list(DISTINCT threat_type)) AS past_types,
        max(detected_at) AS last_past
    FROM _clean_history WHERE source_ip IS NOT NULL GROUP BY source_ip
)
SELECT n.source_ip, n.new_threats, p.past_threats, p.past_types, p.last_past
FROM now n JOIN past p ON n.source_ip = p.source_ip
