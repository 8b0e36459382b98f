-- uses: _pair_failures
SELECT "partition", "offset", source_ip, destination_ip, "timestamp", failures_5min FROM _pair_failures
