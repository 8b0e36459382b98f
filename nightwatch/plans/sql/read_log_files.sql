-- uses: _decoded
SELECT CAST(NULL AS VARCHAR) AS log_key, log_data, CAST(NULL AS TIMESTAMPTZ) AS kafka_timestamp
FROM _decoded WHERE log_data IS NOT NULL
