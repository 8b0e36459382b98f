SELECT line_id,
    coalesce(nullif(regexp_extract(line, '(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})', 1), ''), 'unknown') AS source_ip
FROM firewall_lines
