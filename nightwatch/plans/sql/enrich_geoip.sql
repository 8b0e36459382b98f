-- uses: _source_countries
SELECT source_ip, ip_number, country FROM _source_countries
