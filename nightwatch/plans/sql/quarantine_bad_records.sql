-- uses: _decoded, _parsed_logs
WITH checked AS (
    SELECT d."partition", d."offset", d.log_data, d.kafka_timestamp, p.source_ip, p."timestamp",
        CASE WHEN d.log_data IS NOT NULL AND json_valid(d.log_data)
             THEN json_type(d.log_data::JSON) = 'OBJECT' ELSE false END AS is_object
    FROM _decoded d LEFT JOIN _parsed_logs p ON p."partition" = d."partition" AND p."offset" = d."offset"
)
SELECT "partition", "offset",
    CASE WHEN log_data IS NULL THEN 'null_value'
         WHEN NOT is_object THEN 'not_object'
         WHEN source_ip IS NULL THEN 'no_source'
         WHEN "timestamp" IS NULL THEN 'no_time'
         ELSE 'time_ahead' END AS reason,
    log_data AS raw_value, kafka_timestamp
FROM checked
WHERE log_data IS NULL OR NOT is_object OR source_ip IS NULL OR "timestamp" IS NULL
   OR epoch_us("timestamp") > epoch_us(kafka_timestamp) + 3600000000
