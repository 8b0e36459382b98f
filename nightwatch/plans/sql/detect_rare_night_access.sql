-- uses: valid_logs
WITH counts AS (SELECT source_ip, count(*) AS baseline_events FROM valid_logs GROUP BY source_ip)
SELECT v."partition", v."offset", v."timestamp", v.source_ip, v.destination_ip, v.source_port, v.destination_port,
    v.protocol, v.action, v.bytes, v.log_level, v.message, v.kafka_timestamp, v.hour_of_day, v.day_of_week,
    v.is_internal_ip, c.baseline_events, 'SUSPICIOUS_TIMING' AS threat_type
FROM valid_logs v JOIN counts c ON v.source_ip = c.source_ip
WHERE c.baseline_events <= 5
  AND (epoch_us(v."timestamp") % 86400000000 + 86400000000) % 86400000000 >= 7200000000
  AND (epoch_us(v."timestamp") % 86400000000 + 86400000000) % 86400000000 < 14400000000
