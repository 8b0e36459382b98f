"""Long-running stream jobs built on the streaming detectors.

Every job takes its checkpoint folder explicitly; restarting with the same
checkpoint resumes where the stopped run left off.  Sinks are either
exactly-once (file sink commit log) or idempotent under replay (keyed upserts,
writes keyed by batch id, anti-joins on message ids).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightwatch.functions.rules import DEFAULT_LIMITS, LabelLimits, severity_band
from nightwatch.operators import alerts, detect, parse
from nightwatch.operators.history import event_fields
from nightwatch.session import materialize
from nightwatch.sources import search_index, threat_store
from nightwatch.sources.tables import read_if_written
from nightwatch.streaming.detection import (
    DEFAULT_LATENESS,
    detect_threats_stream,
    login_scan_night_stream,
    rule_detectors_stream,
)
from nightwatch.streaming.triggers import count_emitted

TEN_SECONDS = {"processingTime": "10 seconds"}


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_threat_detection(records: DataFrame, store: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                           trigger: dict | None = None, quarantine: str | None = None,
                           limits: LabelLimits = DEFAULT_LIMITS) -> list[StreamingQuery]:
    """Detect threats continuously into the date-partitioned store; rejected records go to ``quarantine``.

    A ``TriggerLog`` of the session keeps what each trigger read, emitted and
    dropped as too late; rejected records are kept, with their reason, in the
    quarantine folder.
    """
    threats = count_emitted(detect_threats_stream(records, lateness, limits=limits))
    queries = [threat_store.stream_threat_files(threats, store, checkpoint + "/threats", trigger=trigger)]
    if quarantine:
        rejected = parse.quarantine_bad_records(records, distinct=False)
        writer = (
            rejected.writeStream.format("parquet")
            .option("path", quarantine)
            .option("checkpointLocation", checkpoint + "/quarantine")
            .outputMode("append")
        )
        queries.append(_trigger(writer, trigger).start())
    return queries


def start_rule_detectors(records: DataFrame, sink: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                         trigger: dict | None = None) -> StreamingQuery:
    """Brute-force, port-scan and flood hits from one shared state, appended to ``sink``."""
    writer = (
        count_emitted(rule_detectors_stream(records, lateness))
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def store_rare_sources(baseline: DataFrame) -> DataFrame:
    """The rare sources of ``baseline``, counted now and stored, for any number of job starts."""
    return materialize(detect.rare_sources(baseline))


def start_login_scan_night_rules(records: DataFrame, baseline: DataFrame, sink: str, checkpoint: str,
                                 lateness: str = DEFAULT_LATENESS, trigger: dict | None = None,
                                 rare: DataFrame | None = None) -> StreamingQuery:
    """Login bursts, wide scans and night access by sources that are rare in ``baseline``, appended to ``sink``.

    The rare sources are counted once, when the job starts; restart it to count
    them anew.  A restart over an unchanged baseline can be given the ones that
    ``store_rare_sources`` counted as ``rare`` and then does not read the baseline.
    State is kept in RocksDB, which Spark needs for state in parts.
    """
    conf = records.sparkSession.conf
    if rare is None:
        rare = store_rare_sources(baseline)
    writer = (
        count_emitted(login_scan_night_stream(records, rare, lateness))
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ROCKS_DB)
    try:
        return _trigger(writer, trigger).start()
    finally:
        conf.set(_STATE_STORE, before)


def _print_lines(rows) -> None:
    for row in rows:
        print(row[0])


def start_console_threats(records: DataFrame, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                          trigger: dict | None = None, copy_to: str | None = None) -> StreamingQuery:
    """Append detected threats to the console every ten seconds, untruncated.

    Each executor prints the rows of its own partitions, one JSON object a
    line, to its own console, so a batch of any size passes.
    ``copy_to`` also keeps each micro-batch under ``copy_to/batch=<id>``;
    writing a replayed batch again replaces its own folder, so the copy holds
    every emitted row once.
    """
    threats = detect_threats_stream(records, lateness)

    def copy_and_print(batch: DataFrame, batch_id: int) -> None:
        if copy_to is not None:
            kept = f"{copy_to}/batch={batch_id}"
            batch.write.mode("overwrite").parquet(kept)
            batch = batch.sparkSession.read.schema(batch.schema).parquet(kept)
        lines = batch.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
        lines.foreachPartition(_print_lines)

    writer = threats.writeStream.foreachBatch(copy_and_print).outputMode("append")
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or TEN_SECONDS)).start()


FEED_COLUMNS = ["partition", "offset", "timestamp", "sourceIp", "threatType", "riskScore", "details"]


def threat_feed(spark: SparkSession, store: str, severity: str | None = None) -> DataFrame:
    """New stored threats as dashboard events, as a stream over the store's new files."""
    schema = spark.read.parquet(store).schema
    stored = spark.readStream.schema(schema).parquet(store)
    if severity is not None:
        stored = stored.where(severity_band(F.col("risk_score")) == severity.strip().upper())
    details = F.format_string(
        "%s: failed_count=%d request_count=%d",
        F.lower(F.regexp_replace(F.col("threat_type"), "_", " ")),
        F.col("failed_count"),
        F.col("request_count"),
    )
    return stored.select(
        "partition", "offset",
        *event_fields(F.col("timestamp"), F.col("source_ip"), F.col("threat_type"), F.col("risk_score"), details),
        threat_store.DATE_COLUMN,
    )


def feed_batch(batch: DataFrame, sink: str) -> None:
    """Append the threats that ``sink`` does not hold yet.

    A rerun of the store job writes new files with the same threats, and a
    restarted stream may repeat a batch; neither feeds a threat twice.  Only
    the dates of the batch are read back.
    """
    record, date = ["partition", "offset"], threat_store.DATE_COLUMN
    fresh = batch.dropDuplicates(record)
    fed = read_if_written(batch.sparkSession, sink)
    if fed is not None:
        days = [row[0] for row in batch.select(date).distinct().collect()]
        fresh = fresh.join(fed.where(F.col(date).isin(days)).select(record), record, "left_anti")
    fresh.write.mode("append").partitionBy(date).parquet(sink)


def start_threat_feed(spark: SparkSession, store: str, sink: str, checkpoint: str, severity: str | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Feed each stored threat once to ``sink``, partitioned by event date."""
    writer = threat_feed(spark, store, severity).writeStream.foreachBatch(lambda batch, _: feed_batch(batch, sink))
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def alert_outbox_stream(spark: SparkSession, store: str, channels: DataFrame, lateness: str = "10 minutes",
                        bucket_seconds: int = alerts.BUCKET_SECONDS) -> DataFrame:
    """Outbox rows per closed five-minute bucket, from the threat store read as a stream.

    A bucket is emitted once, when the threat watermark passes its end.  The
    small channel table joins each micro-batch as a static side.
    """
    schema = spark.read.parquet(store).schema
    threats = spark.readStream.schema(schema).parquet(store).withWatermark("timestamp", lateness)
    matched = threats.join(alerts.channels_by_score(channels), "risk_score")
    grouped = matched.groupBy(
        "source_ip", "threat_type", F.window("timestamp", f"{bucket_seconds} seconds").alias("bucket"), "channel",
        "target",
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.max("risk_score").cast("int").alias("max_score"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    shaped = grouped.select(
        "source_ip", "threat_type", F.col("bucket.start").alias("bucket_start"), "channel", "target", "events",
        "max_score", "first_seen", "last_seen",
    )
    return alerts.with_payload(shaped).select(*alerts.OUTBOX_COLUMNS)


OUTBOX_KEY = ["source_ip", "threat_type", "bucket_start", "channel", "target"]


def publish_batch(batch: DataFrame, outbox_folder: str, topic_folder: str) -> None:
    """Record the outbox rows and publish the alerts that are not there yet, so a repeated batch changes nothing."""
    spark = batch.sparkSession
    recorded = read_if_written(spark, outbox_folder)
    fresh = batch if recorded is None else batch.join(recorded.select(OUTBOX_KEY), OUTBOX_KEY, "left_anti")
    fresh.write.mode("append").parquet(outbox_folder)
    records = alerts.alert_records(batch)
    published = read_if_written(spark, topic_folder)
    alerts.unpublished(records, published).write.mode("append").parquet(topic_folder)


def start_alert_dispatch(spark: SparkSession, store: str, channels: DataFrame, outbox_folder: str,
                         topic_folder: str, checkpoint: str, lateness: str = "10 minutes",
                         trigger: dict | None = None) -> StreamingQuery:
    """Turn stored threats into alerts per closed bucket and publish each alert id once."""
    outbox = alert_outbox_stream(spark, store, channels, lateness)
    writer = outbox.writeStream.outputMode("append").foreachBatch(
        lambda batch, _: publish_batch(batch, outbox_folder, topic_folder)
    )
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def flush_alerts(spark: SparkSession, store: str, channels: DataFrame, outbox_folder: str, topic_folder: str) -> None:
    """On a drained, finished stream, publish the buckets the watermark never closed."""
    every = alerts.build_alerts(spark.read.parquet(store), channels)
    done = read_if_written(spark, outbox_folder)
    open_rows = every if done is None else every.join(done.select(OUTBOX_KEY), OUTBOX_KEY, "left_anti")
    publish_batch(open_rows, outbox_folder, topic_folder)


def sync_batch(batch: DataFrame, url: str, table: str, index_folder: str, properties: dict | None = None) -> None:
    """Upsert one micro-batch into the relational table and index it with deterministic ids."""
    batch.persist()
    threat_store.upsert_jdbc(batch, url, table, ["partition", "offset"], properties)
    search_index.write_search_index(search_index.threat_documents(batch), index_folder)
    batch.unpersist()


def start_threat_store_sync(records: DataFrame, url: str, table: str, index_folder: str, checkpoint: str,
                            lateness: str = DEFAULT_LATENESS, trigger: dict | None = None,
                            properties: dict | None = None) -> StreamingQuery:
    """Keep the relational table and the search index in step with the detection stream."""
    threats = detect_threats_stream(records, lateness)
    writer = threats.writeStream.outputMode("append").foreachBatch(
        lambda batch, _: sync_batch(batch, url, table, index_folder, properties)
    )
    return _trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def read_log_files(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Newline-delimited JSON log files as the envelope (no key or broker time).

    Lines are split on ``\\n`` only.  As a stream, the checkpoint records which
    files were processed, so a restart reads no file twice.
    """
    reader = (spark.readStream if streaming else spark.read).option("lineSep", "\n")
    lines = reader.text(folder)
    return lines.select(
        F.lit(None).cast("string").alias("log_key"),
        F.col("value").alias("log_data"),
        F.lit(None).cast("timestamp").alias("kafka_timestamp"),
    )
