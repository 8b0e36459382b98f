-- uses: valid_logs, _ip_numbers, _ranges_by_block
SELECT a.source_ip, a.ip_number, r.country
FROM _ip_numbers a LEFT JOIN _ranges_by_block r
    ON r.block = a.ip_number // 65536 AND a.ip_number BETWEEN r.ip_start AND r.ip_end
