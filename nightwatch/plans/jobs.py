"""Whole batch jobs: detection into the threat store, alert outbox and publishing, store merges.

Each job reads the stored tables under ``folder``, writes its result under a
path it is given (or a new path under the session's shared folder) and
returns the written result read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.functions.network import is_internal_ip
from nightwatch.functions.time import hour_of_day, utc_date, utc_iso_micros
from nightwatch.operators import alerts, detect, parse
from nightwatch.operators.history import STORE_COLUMNS
from nightwatch.plans import detection, reports, textlogs
from nightwatch.schemas import LOG_FIELDS, THREAT_COLUMNS
from nightwatch.session import materialize, work_path
from nightwatch.sources import broker, search_index, threat_store
from nightwatch.sources.tables import read_if_written, read_table


def batch_threat_detection(spark: SparkSession, folder: str, output: str | None = None,
                           quarantine: str | None = None) -> DataFrame:
    """Detect threats over all stored records into a date-partitioned table; quarantine rejects.

    A rerun replaces every date that the records cover, also one that has no
    threats any more, so the table is the same after any number of runs.
    """
    target = output or work_path(spark, "threats")
    rejected = quarantine or work_path(spark, "quarantine")
    broker_time = utc_date(F.col("timestamp"))
    first, last = detection.log_records(spark, folder).agg(F.min(broker_time), F.max(broker_time)).first()
    covered = {first + dt.timedelta(days=day) for day in range((last - first).days + 1)} if first else set()
    threat_store.replace_dates(threat_store.with_event_date(detection.threats(spark, folder)), target, covered)
    parse.quarantine_bad_records(detection.log_records(spark, folder)).write.mode("overwrite").parquet(rejected)
    return threat_store.read_threat_files(spark, target).select(*THREAT_COLUMNS, threat_store.DATE_COLUMN)


def all_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the network, firewall and web logs in one shape; only network events have a port."""
    events = detection.valid_logs(spark, folder).select(
        F.lit("network").alias("origin"), F.concat_ws(":", "partition", "offset").alias("record_id"), "timestamp",
        "source_ip", "action", "destination_port")
    lines = [
        ("firewall", textlogs.parse_firewall_logs(spark, folder).where("source_ip != 'unknown'")),
        ("web", textlogs.parse_web_logs(spark, folder).where("timestamp is not null")),
    ]
    for origin, parsed in lines:
        events = events.unionByName(parsed.select(
            F.lit(origin).alias("origin"), F.col("line_id").cast("string").alias("record_id"), "timestamp", "source_ip",
            "action", F.lit(None).cast("int").alias("destination_port")))
    return events.withColumns({
        "hour_of_day": hour_of_day(F.col("timestamp")), "is_internal_ip": is_internal_ip(F.col("source_ip"))})


def unified_threat_detection(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Threats over all three kinds of log, in which a source's activity adds up; stored under ``output``."""
    threats = detect.detect_threats(all_events(spark, folder)).select(
        "origin", "record_id", "timestamp", "source_ip", "action", "is_internal_ip", "request_count", "failed_count",
        "threat_type", "risk_score")
    return threat_store.store_threats(threats, output or work_path(spark, "unified-threats")).select(*threats.columns)


def write_threat_files(spark: SparkSession, folder: str, output: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Detected threats stored partitioned by event date, read back."""
    target = output or work_path(spark, "threat-files")
    threat_store.write_threat_files(detection.threats(spark, folder), target, fmt)
    return threat_store.read_threat_files(spark, target, fmt).select(*THREAT_COLUMNS, threat_store.DATE_COLUMN)


def build_alerts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The alert outbox written as a table and read back."""
    target = output or work_path(spark, "alert-outbox")
    channels = read_table(spark, folder, "alert_channels")
    alerts.build_alerts(detection.threats(spark, folder), channels).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def publish_alerts(spark: SparkSession, folder: str, topic_folder: str | None = None,
                   bootstrap_servers: str | None = None) -> DataFrame:
    """Publish outbox alerts to the alerts topic, skipping alert ids already published.

    ``topic_folder`` keeps what was published, against which replays are
    checked.  With a broker (``bootstrap_servers``) it must be given.
    """
    if bootstrap_servers and topic_folder is None:
        raise ValueError("give topic_folder with a broker: it records which alerts were sent")
    channels = read_table(spark, folder, "alert_channels")
    records = alerts.alert_records(alerts.build_alerts(detection.threats(spark, folder), channels))
    target = topic_folder or work_path(spark, "alerts-topic")
    published = read_if_written(spark, target)
    fresh = alerts.unpublished(records, published)
    if bootstrap_servers:
        fresh = materialize(fresh)
        broker.write_records(fresh, broker.ALERT_TOPIC, bootstrap_servers=bootstrap_servers)
    fresh.withColumn("topic", F.lit(broker.ALERT_TOPIC)).write.mode("append").parquet(target)
    return spark.read.parquet(target).select("alert_id", "key", "value")


def security_log_records(valid: DataFrame) -> DataFrame:
    """Valid logs in the producer's wire format: key = source address, value = JSON of the ten fields.

    Null fields are omitted; the time is ISO-8601 UTC with six fractional digits.
    """
    fields = [utc_iso_micros(F.col("timestamp")).alias("timestamp")] + [F.col(c) for c in LOG_FIELDS[1:]]
    value = F.to_json(F.struct(*fields))
    return valid.select(
        "partition",
        "offset",
        "source_ip",
        "timestamp",
        F.encode(F.col("source_ip"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def publish_security_logs(spark: SparkSession, folder: str, topic_folder: str | None = None,
                          bootstrap_servers: str | None = None, topic: str = broker.LOG_TOPIC) -> DataFrame:
    """Write valid logs back out as keyed records, in source order per key.

    Records that share a key and a source partition go to one task in offset
    order, which is what keeps a broker's per-key order.
    """
    records = security_log_records(detection.valid_logs(spark, folder))
    ordered = records.repartition("source_ip", "partition").sortWithinPartitions("partition", "offset")
    if bootstrap_servers:
        broker.write_records(ordered, topic, bootstrap_servers=bootstrap_servers)
        return ordered.select("partition", "offset", "key", "value")
    target = topic_folder or work_path(spark, "log-topic")
    ordered.select("partition", "offset", "key", "value").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


NEW_ID_BASE = -1


def merge_ids(partition, offset) -> F.Column:
    """A threat id from a record's position: negative, so it never meets the store's positive ids."""
    return F.lit(NEW_ID_BASE) - (partition.cast("bigint") * F.lit(1 << 48) + offset)


def threat_rows(threats: DataFrame, detector: str = "classifier") -> DataFrame:
    """Detected threats in the stored threat shape."""
    details = F.format_string(
        "%s: failed_count=%d request_count=%d",
        F.lower(F.regexp_replace(F.col("threat_type"), "_", " ")),
        F.col("failed_count"),
        F.col("request_count"),
    )
    return threats.select(
        merge_ids(F.col("partition"), F.col("offset")).alias("threat_id"),
        F.col("timestamp").alias("detected_at"),
        "source_ip",
        "destination_ip",
        "threat_type",
        "risk_score",
        details.alias("details"),
        F.lit(detector).alias("detector"),
    )


def threat_store_merge(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge detected threats into the threat store under ``output`` and return the store.

    A threat replaces the stored row with its id; every other stored row stays,
    and only the dates of replaced and new rows are written.  A store that does
    not exist yet starts as the cleaned threat history.  A second merge changes
    nothing.
    """
    target = output or work_path(spark, "threat-store")
    if read_if_written(spark, target) is None:
        threat_store.upsert_threat_files(reports.clean_history(spark, folder), target, ["threat_id"], "detected_at")
    found = threat_rows(detection.threats(spark, folder))
    return threat_store.upsert_threat_files(found, target, ["threat_id"], "detected_at").select(*STORE_COLUMNS)


def write_search_index(spark: SparkSession, folder: str, target: str | None = None,
                       index: str = search_index.DEFAULT_INDEX, options: dict | None = None) -> DataFrame:
    """Index detected threats with deterministic ids; the indexed documents are returned."""
    docs = search_index.threat_documents(detection.threats(spark, folder), index)
    if options:
        search_index.write_search_index(docs, target or index, options)
        return docs
    out = target or work_path(spark, "search-index")
    search_index.write_search_index(docs, out)
    return search_index.read_bulk_documents(spark, out)


def land_valid_logs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse, validate and de-duplicate the stored topic once into a date-partitioned Parquet table.

    Parsing the JSON payload is the dominant cost per row; detectors and
    reports can then run on the landed table (every operator takes a parsed
    DataFrame) instead of parsing the raw topic again.  A rerun replaces the
    dates it processed.
    """
    target = output or work_path(spark, "valid-logs")
    valid = detection.valid_logs(spark, folder).withColumn(
        threat_store.DATE_COLUMN, utc_date(F.col("timestamp"))
    )
    (
        valid.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(threat_store.DATE_COLUMN)
        .parquet(target)
    )
    return spark.read.parquet(target)
