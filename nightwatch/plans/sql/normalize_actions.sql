SELECT line_id,
    CASE WHEN lower(line) LIKE '%deny%' OR lower(line) LIKE '%drop%' THEN 'DENY'
         WHEN lower(line) LIKE '%allow%' OR lower(line) LIKE '%accept%' THEN 'ALLOW'
         ELSE 'UNKNOWN' END AS action
FROM firewall_lines
