-- uses: _decoded
-- Broker records parsed into the ten-field security log, one row per distinct record
-- whose payload is one JSON object with a source_ip (DuckDB).
-- Payload bytes are decoded as UTF-8 with each invalid sequence (maximal subpart)
-- replaced by U+FFFD.
WITH objects AS (
    SELECT "partition", "offset", kafka_timestamp, log_data::JSON AS j
    FROM _decoded
    WHERE CASE WHEN log_data IS NOT NULL AND json_valid(log_data)
               THEN json_type(log_data::JSON) = 'OBJECT' ELSE false END
),
fields AS (
    SELECT "partition", "offset", kafka_timestamp,
        CASE json_type(j -> '$.timestamp')
            WHEN 'VARCHAR' THEN try_cast(regexp_replace(j ->> '$.timestamp', '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)
            WHEN 'UBIGINT' THEN try(make_timestamp(try_cast(j ->> '$.timestamp' AS BIGINT) * 1000000) AT TIME ZONE 'UTC')
            WHEN 'BIGINT' THEN try(make_timestamp(try_cast(j ->> '$.timestamp' AS BIGINT) * 1000000) AT TIME ZONE 'UTC')
        END AS "timestamp",
        CASE WHEN json_type(j -> '$.source_ip') <> 'NULL' THEN j ->> '$.source_ip' END AS source_ip,
        CASE WHEN json_type(j -> '$.destination_ip') <> 'NULL' THEN j ->> '$.destination_ip' END AS destination_ip,
        CASE WHEN json_type(j -> '$.source_port') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(j ->> '$.source_port' AS INTEGER) END AS source_port,
        CASE WHEN json_type(j -> '$.destination_port') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(j ->> '$.destination_port' AS INTEGER) END AS destination_port,
        CASE WHEN json_type(j -> '$.protocol') <> 'NULL' THEN j ->> '$.protocol' END AS protocol,
        CASE WHEN json_type(j -> '$.action') <> 'NULL' THEN j ->> '$.action' END AS action,
        CASE WHEN json_type(j -> '$.bytes') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(j ->> '$.bytes' AS BIGINT) END AS bytes,
        CASE WHEN json_type(j -> '$.log_level') <> 'NULL' THEN j ->> '$.log_level' END AS log_level,
        CASE WHEN json_type(j -> '$.message') <> 'NULL' THEN j ->> '$.message' END AS message
    FROM objects
)
SELECT "partition", "offset", "timestamp", source_ip, destination_ip, source_port, destination_port, protocol,
    action, bytes, log_level, message, kafka_timestamp,
    CAST(((epoch_us("timestamp") % 86400000000 + 86400000000) % 86400000000) // 3600000000 AS INTEGER) AS hour_of_day,
    CAST(((epoch_us("timestamp") // 86400000000 + 4) % 7 + 7) % 7 + 1 AS INTEGER) AS day_of_week,
    coalesce(
        regexp_matches(rtrim(source_ip, '.'), '^([0-9]+)\.([0-9]+)\.[^.]*\.[^.]*$')
        AND (try_cast(regexp_extract(rtrim(source_ip, '.'), '^([0-9]+)\.', 1) AS HUGEINT) = 10
            OR (try_cast(regexp_extract(rtrim(source_ip, '.'), '^([0-9]+)\.', 1) AS HUGEINT) = 172
                AND try_cast(regexp_extract(rtrim(source_ip, '.'), '^[0-9]+\.([0-9]+)\.', 1) AS HUGEINT) BETWEEN 16 AND 31)
            OR (try_cast(regexp_extract(rtrim(source_ip, '.'), '^([0-9]+)\.', 1) AS HUGEINT) = 192
                AND try_cast(regexp_extract(rtrim(source_ip, '.'), '^[0-9]+\.([0-9]+)\.', 1) AS HUGEINT) = 168)),
        false) AS is_internal_ip
FROM fields
WHERE source_ip IS NOT NULL
