"""Schemas shared by the parsers, detectors and sinks."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ten-field security log carried in each broker record's JSON payload.
LOG_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("source_ip", StringType()),
        StructField("destination_ip", StringType()),
        StructField("source_port", IntegerType()),
        StructField("destination_port", IntegerType()),
        StructField("protocol", StringType()),
        StructField("action", StringType()),
        StructField("bytes", LongType()),
        StructField("log_level", StringType()),
        StructField("message", StringType()),
    ]
)

LOG_FIELDS = [f.name for f in LOG_SCHEMA.fields]

# Broker record identity; rows equal in these columns are one record.
RECORD_ID = ["topic", "partition", "offset"]

# Columns of a parsed, enriched log row (what detection consumes).
PARSED_COLUMNS = (
    ["partition", "offset"]
    + LOG_FIELDS
    + ["kafka_timestamp", "hour_of_day", "day_of_week", "is_internal_ip"]
)

# Columns of a classified threat row.
THREAT_COLUMNS = PARSED_COLUMNS + [
    "failed_attempts",
    "request_count",
    "failed_count",
    "threat_type",
    "risk_score",
]

BROKER_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

THREAT_STORE_SCHEMA = StructType(
    [
        StructField("threat_id", LongType()),
        StructField("detected_at", TimestampType()),
        StructField("source_ip", StringType()),
        StructField("destination_ip", StringType()),
        StructField("threat_type", StringType()),
        StructField("risk_score", IntegerType()),
        StructField("details", StringType()),
        StructField("detector", StringType()),
    ]
)

# Labels written by the detectors.
THREAT_TYPES = [
    "BRUTE_FORCE",
    "DDOS_ATTEMPT",
    "SSH_RDP_ATTACK",
    "OFF_HOURS_ACCESS",
    "PORT_SCAN",
    "SUSPICIOUS_TIMING",
]
