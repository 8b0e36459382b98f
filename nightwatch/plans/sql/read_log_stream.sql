-- uses: _distinct_records
SELECT key, value, topic, "partition", "offset", "timestamp" FROM _distinct_records
