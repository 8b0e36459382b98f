-- uses: valid_logs
SELECT "partition", "offset", source_ip, "timestamp",
    count(*) OVER (PARTITION BY source_ip ORDER BY epoch_us("timestamp")
                   RANGE BETWEEN 60000000 PRECEDING AND CURRENT ROW) AS requests_per_min
FROM valid_logs
