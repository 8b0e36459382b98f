-- uses: _threats, _source_countries
SELECT t.*, c.country FROM _threats t LEFT JOIN _source_countries c ON c.source_ip = t.source_ip
