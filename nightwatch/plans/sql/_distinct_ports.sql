-- uses: valid_logs
SELECT a.*, (
    SELECT count(DISTINCT b.destination_port) FROM valid_logs b
    WHERE b.source_ip = a.source_ip
      AND epoch_us(b."timestamp") BETWEEN epoch_us(a."timestamp") - 60000000 AND epoch_us(a."timestamp")
) AS unique_ports
FROM valid_logs a
