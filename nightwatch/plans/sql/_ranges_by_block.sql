SELECT b AS block, ip_start, ip_end, country
FROM geo_ranges, range(ip_start // 65536, ip_end // 65536 + 1) t(b)
WHERE ip_start <= ip_end
