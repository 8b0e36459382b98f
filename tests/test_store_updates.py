"""Stored threats that later runs add to and correct."""

import datetime as dt

from pyspark.sql import functions as F

from nightwatch.operators import detect, parse
from nightwatch.plans import detection, incremental, jobs
from nightwatch.schemas import RECORD_ID, THREAT_COLUMNS
from nightwatch.sources import threat_store
from tests.helpers import payload, record, records


def rows_of(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def all_threats(df):
    return detect.detect_threats(parse.read_valid_logs(df, distinct=False), dedupe_by=RECORD_ID).select(*THREAT_COLUMNS)


def test_late_records_correct_earlier_days(spark, scratch):
    day = 86400
    # Made-up failures at noon: 45 arrive in time, 10 of the same minutes a day late, with other sources around them.
    first = [record(i, payload(i), broker_seconds=i) for i in range(45)]
    first += [record(100 + i, payload(i, source="192.0.2.7"), broker_seconds=i) for i in range(12)]
    late = [record(200 + i, payload(20 + i), broker_seconds=day + i) for i in range(10)]
    late += [record(300, payload(day + 41000, source="192.0.2.9"), broker_seconds=day + 41000), first[3]]
    runs = [(dt.date(2026, 3, 2), first), (dt.date(2026, 3, 3), late)]
    logs, threats, so_far = scratch + "/logs", scratch + "/threats", []
    reports = []
    for run_date, rows in runs:
        so_far += rows
        changes = incremental.update_threats(records(spark, rows), run_date, logs, threats).collect()
        reports.append({row["event_date"]: (row["added"], row["changed"]) for row in changes})
        stored = spark.read.parquet(threats).select(*THREAT_COLUMNS)
        assert rows_of(stored) == rows_of(all_threats(records(spark, so_far)))
        before = rows_of(spark.read.parquet(threats))
        assert incremental.update_threats(records(spark, rows), run_date, logs, threats).count() == 0
        assert rows_of(spark.read.parquet(threats)) == before
    assert reports[0] == {dt.date(2026, 3, 2): (37, 0)}
    assert reports[1][dt.date(2026, 3, 3)] == (1, 0) and reports[1][dt.date(2026, 3, 2)][1] > 0


def test_runs_add_up_to_all_threats(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    report = incremental.incremental_threat_update(spark, folder, scratch + "/threats")
    expected = detection.threats(spark, folder)
    assert report.agg(F.sum("added")).first()[0] == expected.count()
    assert rows_of(spark.read.parquet(scratch + "/threats").select(*THREAT_COLUMNS)) == rows_of(expected)


def test_merge_keeps_rows_that_the_store_already_has(spark, data_dir, scratch):
    folder, target = f"{data_dir}/sf0.001", scratch + "/store"
    merged = rows_of(jobs.threat_store_merge(spark, folder, target))
    other = spark.read.parquet(target).limit(1).drop("event_date").withColumn("threat_id", F.lit(10 ** 15))
    other = spark.createDataFrame(other.collect(), other.schema)
    threat_store.upsert_threat_files(other, target, ["threat_id"], "detected_at")
    again = jobs.threat_store_merge(spark, folder, target)
    assert rows_of(again) == sorted(merged + rows_of(other))


def test_upsert_writes_only_touched_dates(spark, scratch):
    def threats(*rows):
        return spark.createDataFrame([(i, dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc), s) for i, day, s in rows],
                                     "id int, timestamp timestamp, score int")

    def files():
        return {row[0] for row in spark.read.parquet(scratch).select(F.input_file_name()).distinct().collect()}

    threat_store.upsert_threat_files(threats((1, 2, 5), (2, 3, 5), (3, 4, 5)), scratch, ["id"])
    before = files()
    # The second threat moves to another day, which leaves its old day empty.
    found = threat_store.upsert_threat_files(threats((2, 4, 9)), scratch, ["id"])
    assert sorted((r["id"], r["event_date"].day, r["score"]) for r in found.collect()) == [(1, 2, 5), (2, 4, 9), (3, 4, 5)]
    assert {f for f in before if "03-02" in f} <= files()


def test_replaced_dates_leave_the_other_dates_unread(spark, scratch, monkeypatch):
    def threats(*days):
        return spark.createDataFrame([(day, dt.date(2026, 3, day)) for day in days], "id int, event_date date")

    threat_store.replace_dates(threats(2, 3, 4, 5), scratch, {dt.date(2026, 3, day) for day in (2, 3, 4, 5)})
    looked_at, dates_of = [], threat_store._dates
    monkeypatch.setattr(threat_store, "_dates", lambda rows: looked_at.append(dates_of(rows)) or looked_at[-1])
    # The 3rd stays filled, the 4th becomes empty and the 9th never had a row.
    threat_store.replace_dates(threats(3), scratch, {dt.date(2026, 3, day) for day in (3, 4, 9)})
    assert looked_at == [{dt.date(2026, 3, 3)}, {dt.date(2026, 3, 4)}]
    assert sorted(row["id"] for row in spark.read.parquet(scratch).collect()) == [2, 3, 5]


def test_counts_reach_back_over_midnight(spark, scratch):
    # Made-up failures around midnight: the counts of the second day reach back into the first.
    midnight = 12 * 3600
    rows = [record(i, payload(midnight - 30 + i), broker_seconds=midnight - 30 + i) for i in range(60)]
    logs, threats = scratch + "/logs", scratch + "/threats"
    for run_date, part in ((dt.date(2026, 3, 2), rows[:30]), (dt.date(2026, 3, 3), rows[30:] + rows[30:35])):
        incremental.update_threats(records(spark, part), run_date, logs, threats)
    assert rows_of(spark.read.parquet(threats).select(*THREAT_COLUMNS)) == rows_of(all_threats(records(spark, rows)))
