-- uses: _activity
SELECT "partition", "offset", source_ip, "timestamp", failed_count FROM _activity
