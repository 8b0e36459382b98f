import uuid

import pytest
from pyspark.sql import functions as F

from nightwatch.operators import alerts, detect
from nightwatch.schemas import THREAT_COLUMNS
from nightwatch.sources import threat_store
from nightwatch.streaming import jobs as stream_jobs
from tests.helpers import log_row, logs

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _threats(spark):
    # Off-hours events at 23:00 on two dates, plus a burst at noon.
    rows = [log_row(i, 39600 + i * 86400, source=f"192.0.2.{i}") for i in range(2)]
    rows += [log_row(10 + i, i) for i in range(60)]
    return detect.detect_threats(logs(spark, rows)).select(*THREAT_COLUMNS)


def test_threat_files_rerun_is_idempotent(spark, scratch):
    threats = _threats(spark)
    for _ in range(2):
        threat_store.write_threat_files(threats, scratch + "/store")
    back = threat_store.read_threat_files(spark, scratch + "/store")
    assert back.count() == threats.count()
    assert back.select("event_date").distinct().count() == 2
    one_day = threat_store.read_threat_files(spark, scratch + "/store", days=("2026-03-03", "2026-03-03"))
    assert "PartitionFilters: [isnotnull(event_date" in one_day._jdf.queryExecution().executedPlan().toString()


def test_jdbc_upsert_survives_replay(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    threats = _threats(spark)
    other = threats.limit(1).withColumn("offset", F.lit(99999).cast("bigint"))
    threat_store.upsert_jdbc(other, url, "threats", ["partition", "offset"], DERBY)
    for _ in range(2):
        threat_store.upsert_jdbc(threats, url, "threats", ["partition", "offset"], DERBY)
    back = spark.read.jdbc(url, "threats", properties=DERBY).select(*THREAT_COLUMNS)
    assert back.count() == threats.count() + 1
    assert threats.exceptAll(back).count() == 0
    window = threat_store.read_jdbc_time_range(spark, url, "threats", "timestamp", slices=3, properties=DERBY)
    assert window.count() == threats.count() + 1 and window.rdd.getNumPartitions() == 3
    # Explicit UTC bounds: [12:00:10, 12:00:20) holds ten of the noon burst.
    part = threat_store.read_jdbc_time_range(
        spark, url, "threats", "timestamp", "2026-03-02T12:00:10Z", "2026-03-02T12:00:20Z", slices=2, properties=DERBY
    )
    assert part.count() == 10


def test_materialize_and_shared_folder(spark):
    from nightwatch.session import materialize, shared_dir, work_path

    folder = shared_dir(spark)
    assert folder and work_path(spark, "x").startswith(folder) and work_path(spark, "x") != work_path(spark, "x")
    df = materialize(spark.range(10).withColumnRenamed("id", "n"))
    assert df.count() == 10 and "LogicalRDD" in df._jdf.queryExecution().optimizedPlan().toString()


def test_rewritten_store_feeds_no_threat_twice(spark, scratch):
    threats = _threats(spark)
    for _ in range(2):
        threat_store.write_threat_files(threats, scratch + "/store")
        stream_jobs.start_threat_feed(spark, scratch + "/store", scratch + "/feed", scratch + "/cp").awaitTermination()
    fed = spark.read.parquet(scratch + "/feed")
    assert fed.count() == fed.select("partition", "offset").distinct().count() == threats.count()


def test_repeated_alert_batch_changes_nothing(spark, scratch):
    channels = spark.createDataFrame([(1, "webhook", "https://alerts.example/hook", True, 10)],
                                     "channel_id bigint, channel string, target string, enabled boolean, min_score int")
    outbox = alerts.build_alerts(_threats(spark), channels)
    for _ in range(2):
        stream_jobs.publish_batch(outbox, scratch + "/outbox", scratch + "/topic")
    for folder in ("/outbox", "/topic"):
        assert spark.read.parquet(scratch + folder).count() == outbox.count() > 0
