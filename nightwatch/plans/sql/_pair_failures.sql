-- uses: valid_logs
SELECT *,
    count(*) OVER (PARTITION BY source_ip, destination_ip ORDER BY epoch_us("timestamp")
                   RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW) AS failures_5min
FROM valid_logs WHERE action = 'DENY'
