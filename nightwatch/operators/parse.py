"""Broker records to typed, validated security logs.

``decode_envelope`` turns raw records into text; ``parse_json_logs`` applies
the fixed ten-field schema; ``valid_logs`` keeps the rows detection may use and
``quarantine_bad_records`` keeps every other record with its reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType, VariantType

from nightwatch.functions.network import is_internal_ip
from nightwatch.functions.text import utf8_text
from nightwatch.functions.time import day_of_week, hour_of_day
from nightwatch.schemas import LOG_FIELDS, LOG_SCHEMA, RECORD_ID

# A parsed event may be at most this far ahead of its broker time.
MAX_AHEAD_SECONDS = 3600

# An event time as text: date, "T", time, and "Z" or an offset from UTC.
ISO_TIME = "^\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d(:\\d\\d(\\.\\d+)?)?(Z|[+-]\\d\\d:?\\d\\d)$"
# Seconds from 1970 that a timestamp can hold.
MAX_EPOCH_SECONDS = 9_200_000_000_000

# Only what JSON itself allows: no single quotes and no NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TEXT_FIELDS = [field.name for field in LOG_SCHEMA.fields if field.dataType == StringType()]

# The payload as first element of an array that a marker object closes.
_CLOSED_PAYLOAD = ArrayType(StructType([
    StructField("timestamp", VariantType()), *LOG_SCHEMA.fields[1:], StructField("closed", BooleanType()),
]))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per broker record; replayed copies share topic, partition and offset."""
    return records.dropDuplicates(RECORD_ID)


def decode_envelope(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes as U+FFFD) plus broker time."""
    if distinct:
        records = distinct_records(records)
    return records.select(
        "topic",
        "partition",
        "offset",
        utf8_text(F.col("key")).alias("log_key"),
        utf8_text(F.col("value")).alias("log_data"),
        F.col("timestamp").alias("kafka_timestamp"),
    )


def event_time(value: Column) -> Column:
    """Timestamp of a JSON value: ISO-8601 text with ``Z`` or an offset, or a number of epoch seconds; else null."""
    text = F.try_variant_get(value, "$", "string")
    seconds = F.try_variant_get(value, "$", "decimal(27,9)")
    micros = F.floor(seconds * F.lit(1_000_000)).cast("bigint")
    return F.when(F.schema_of_variant(value) == "STRING", F.when(text.rlike(ISO_TIME), text.try_cast("timestamp"))).when(
        F.abs(seconds) <= MAX_EPOCH_SECONDS, F.timestamp_micros(micros))


def _given_as_text(name: str, value: Column) -> Column:
    """``value`` of the text field ``name``, or null if the payload has an object or array there.

    Only a value that starts like one is looked up again, with its JSON type.
    """
    typed = F.from_json("log_data", StructType([StructField(name, VariantType())]), _STRICT)[name]
    return F.when(~value.rlike("^[{\\[]"), value).when(F.schema_of_variant(typed) == "STRING", value)


def with_log_fields(envelope: DataFrame) -> DataFrame:
    """``envelope`` with the log fields of ``log_data`` and ``is_object``.

    ``is_object`` is true if the text is exactly one JSON object; it and all
    fields are null otherwise.  The text is parsed as an array that a marker object
    closes, so anything after the first object breaks the array or shifts the
    marker.  A field whose value does not fit its type is null.
    """
    closed = F.from_json(F.concat(F.lit("["), "log_data", F.lit(',{"closed":true}]')), _CLOSED_PAYLOAD, _STRICT)

    def whole(elements: Column) -> Column:
        return (F.size(elements) == 2) & elements[0].isNotNull() & elements[1]["closed"]

    def fields(elements: Column) -> Column:
        log = elements[0]
        values = {name: log[name] for name in LOG_FIELDS}
        values["timestamp"] = event_time(log["timestamp"])
        values |= {name: _given_as_text(name, log[name]) for name in _TEXT_FIELDS}
        return F.struct(F.lit(True).alias("is_object"), *[value.alias(name) for name, value in values.items()])

    # The payload is parsed once, inside a generator: filters on parsed fields
    # then stay above it instead of being pushed down as extra, narrowed
    # parses of the same text.
    return envelope.select("*", F.inline_outer(F.transform(F.filter(F.array(closed), whole), fields)))


def parse_envelope(envelope: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Apply the log schema to ``log_data`` and add time features and the internal flag.

    Rows whose payload is not one JSON object with a ``source_ip`` are dropped.
    A field whose value does not fit its type is null and the row stays.
    Extra columns of the envelope (record identity) are carried through.
    """
    carried = [c for c in envelope.columns if c not in ("log_key", "log_data", "kafka_timestamp")]
    parsed = with_log_fields(envelope).select(*carried, *LOG_FIELDS, "kafka_timestamp")
    return with_time_features(parsed.where(F.col("source_ip").isNotNull()), timezone).withColumn(
        "is_internal_ip", is_internal_ip(F.col("source_ip"))
    )


def parse_json_logs(records: DataFrame, timezone: str = "UTC", distinct: bool = True) -> DataFrame:
    """Broker records to the typed security log (one row per parseable record)."""
    return parse_envelope(decode_envelope(records, distinct=distinct), timezone)


def with_time_features(logs: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Add ``hour_of_day`` (0-23) and ``day_of_week`` (1 = Sunday) in ``timezone``."""
    ts = F.col("timestamp")
    return logs.withColumn("hour_of_day", hour_of_day(ts, timezone)).withColumn(
        "day_of_week", day_of_week(ts, timezone)
    )


def _plausible_time(max_ahead_seconds: int):
    ts = F.col("timestamp")
    return ts.isNotNull() & (
        F.unix_micros(ts) <= F.unix_micros(F.col("kafka_timestamp")) + F.lit(max_ahead_seconds * 1_000_000)
    )


def valid_logs(parsed: DataFrame, max_ahead_seconds: int = MAX_AHEAD_SECONDS) -> DataFrame:
    """Parsed rows with a known event time at most ``max_ahead_seconds`` after broker time.

    This removes epoch-millisecond times read as seconds, which land tens of
    millennia ahead and would otherwise push event-time watermarks past all
    real data.
    """
    return parsed.where(_plausible_time(max_ahead_seconds))


def read_valid_logs(records: DataFrame, timezone: str = "UTC", distinct: bool = True) -> DataFrame:
    """Records to valid logs, keeping the record identity columns."""
    return valid_logs(parse_json_logs(records, timezone, distinct=distinct))


def quarantine_bad_records(records: DataFrame, max_ahead_seconds: int = MAX_AHEAD_SECONDS,
                           distinct: bool = True) -> DataFrame:
    """Every distinct record that valid logs leave out, with the first reason that applies."""
    env = decode_envelope(records, distinct=distinct)
    checked = with_log_fields(env)
    reason = (
        F.when(F.col("log_data").isNull(), "null_value")
        .when(F.col("is_object").isNull(), "not_object")
        .when(F.col("source_ip").isNull(), "no_source")
        .when(F.col("timestamp").isNull(), "no_time")
        .when(~_plausible_time(max_ahead_seconds), "time_ahead")
    )
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", F.col("log_data").alias("raw_value"), "kafka_timestamp")
    )
