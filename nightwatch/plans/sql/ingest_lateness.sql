-- uses: valid_logs
SELECT "partition", count(*) AS records,
    count(*) FILTER (WHERE epoch_us(kafka_timestamp) - epoch_us("timestamp") > 60000000) AS late_1m,
    count(*) FILTER (WHERE epoch_us(kafka_timestamp) - epoch_us("timestamp") > 3600000000) AS late_1h,
    max(epoch_us(kafka_timestamp) - epoch_us("timestamp")) / 1000000.0 AS max_lag_s,
    min(epoch_us(kafka_timestamp) - epoch_us("timestamp")) / 1000000.0 AS min_lag_s
FROM valid_logs GROUP BY "partition"
