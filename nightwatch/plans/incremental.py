"""The stored threat table kept up to date run by run, without detecting anything twice.

A record changes the rolling counts of its source from its own event time until
the counts' range later.  Each run finds these stretches of time for the
records it gets, detects threats in them again, and writes the dates on which
the outcome differs from the stored threats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightwatch.functions.time import MICROS_PER_SECOND, floor_div, utc_date
from nightwatch.operators import detect, parse
from nightwatch.plans import detection
from nightwatch.schemas import RECORD_ID, THREAT_COLUMNS
from nightwatch.session import materialize, work_path
from nightwatch.sources.tables import read_if_written
from nightwatch.sources.threat_store import DATE_COLUMN, replace_dates

RUN_COLUMN = "run_date"
THREAT_ID = ["partition", "offset"]
#: Stretches of time are cut into slices as long as the range of the rolling counts.
SLICE_SECONDS = detect.FIVE_MINUTES


def _slice(ts: Column) -> Column:
    return floor_div(F.unix_micros(ts), SLICE_SECONDS * MICROS_PER_SECOND)


def _slice_date(number: Column) -> Column:
    return utc_date(F.timestamp_micros(number * F.lit(SLICE_SECONDS * MICROS_PER_SECOND)))


def _around(slices: DataFrame, *steps: int) -> DataFrame:
    """``slices`` (source_ip, slice) moved by each of ``steps``, each once."""
    return slices.select("source_ip", F.explode(F.array(*[F.col("slice") + step for step in steps])).alias("slice")).distinct()


def _in_slices(rows: DataFrame, slices: DataFrame, dates: set[dt.date]) -> DataFrame:
    """``rows`` whose source and time lie in ``slices``; only ``dates``, those of the slices, are read."""
    found = rows.where(F.col(DATE_COLUMN).isin(dates)) if dates else rows.limit(0)
    return found.withColumn("slice", _slice(F.col("timestamp"))).join(slices, ["source_ip", "slice"], "left_semi").drop("slice")


def update_threats(records: DataFrame, run_date: dt.date, logs: str, threats: str) -> DataFrame:
    """Fold ``records``, which reached the broker on ``run_date``, into the threat table under ``threats``.

    The valid logs of each run are kept under ``logs``, partitioned by run and
    event date, so a late record meets the events it belongs to.  Afterwards the
    table holds the threats among all records given so far.  Returns one row for
    each event_date with ``added`` threats, or ``changed`` ones whose counts,
    label or score differ now.  A run that is repeated, also after a failure,
    leaves the same tables and only reports what it still had to do.
    """
    spark = records.sparkSession
    valid = parse.read_valid_logs(records).withColumn(RUN_COLUMN, F.lit(run_date)).withColumn(DATE_COLUMN, utc_date(F.col("timestamp")))
    valid.hint("rebalance", DATE_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        RUN_COLUMN, DATE_COLUMN).parquet(logs)
    known = spark.read.schema(valid.schema).parquet(logs).where(F.col(RUN_COLUMN) <= F.lit(run_date))

    reached = known.where(F.col(RUN_COLUMN) == F.lit(run_date)).select("source_ip", _slice(F.col("timestamp")).alias("slice")).distinct()
    open_again = materialize(_around(reached, 0, 1))
    # The dates of each slice and of the one before it, which its counts reach back to.
    days = open_again.select(_slice_date(F.col("slice") - 1), _slice_date(F.col("slice"))).distinct().collect()
    open_days = {day for _, day in days}
    nearby = _in_slices(known, _around(open_again, -1, 0), open_days | {day for day, _ in days})
    found = detect.detect_threats(nearby, seconds=SLICE_SECONDS, dedupe_by=RECORD_ID)
    found = materialize(_in_slices(found, open_again, open_days).select(*THREAT_COLUMNS, DATE_COLUMN))

    stored = read_if_written(spark, threats)
    stored = found.limit(0) if stored is None else stored.select(*found.columns)
    judged = ["request_count", "failed_count", "threat_type", "risk_score"]
    before = _in_slices(stored, open_again, open_days).select(*THREAT_ID, F.struct(*judged).alias("before"))
    compared = found.join(before, THREAT_ID, "left")
    changes = materialize(compared.groupBy(DATE_COLUMN).agg(
        F.count(F.when(F.col("before").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("before") != F.struct(*judged), 1)).alias("changed")).where("added + changed > 0"))
    dates = {row[0] for row in changes.select(DATE_COLUMN).collect()}
    if dates:
        whole = stored.where(F.col(DATE_COLUMN).isin(*dates)).join(found.select(*THREAT_ID), THREAT_ID, "left_anti")
        replace_dates(whole.unionByName(found.where(F.col(DATE_COLUMN).isin(*dates))), threats, dates)
    return changes


def incremental_threat_update(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fold the stored records into the threat table under ``output``, one run for each broker date.

    Returns run_date, event_date, added and changed of all runs.
    """
    records, target = detection.log_records(spark, folder), output or work_path(spark, "incremental-threats")
    logs, arrived = work_path(spark, "incremental-logs"), utc_date(F.col("timestamp"))
    report = spark.createDataFrame([], f"{RUN_COLUMN} date, {DATE_COLUMN} date, added bigint, changed bigint")
    for (run_date,) in records.select(arrived.alias("day")).distinct().orderBy("day").collect():
        changes = update_threats(records.where(arrived == F.lit(run_date)), run_date, logs, target)
        report = report.union(changes.select(F.lit(run_date), DATE_COLUMN, "added", "changed"))
    return report
