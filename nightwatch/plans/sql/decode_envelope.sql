-- uses: _decoded
SELECT "partition", "offset", log_key, log_data, kafka_timestamp FROM _decoded
