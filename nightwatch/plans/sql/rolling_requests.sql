-- uses: _activity
SELECT "partition", "offset", source_ip, "timestamp", request_count FROM _activity
