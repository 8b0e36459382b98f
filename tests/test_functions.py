import pytest
from pyspark.sql import functions as F

from nightwatch.functions import (
    day_of_week,
    failed_attempt,
    firewall_action,
    first_ipv4,
    hour_of_day,
    ipv4_number,
    is_internal_ip,
    normalize_threat_type,
    risk_score,
    severity_band,
    threat_label,
    utc_iso_seconds,
)
from nightwatch.functions.time import utc_iso_micros

INTERNAL = [
    ("10.0.0.1", True), ("172.16.0.1", True), ("172.31.255.255", True), ("192.168.0.1", True),
    ("172.15.0.1", False), ("172.32.0.1", False), ("192.169.0.1", False), ("127.0.0.1", False),
    ("169.254.0.1", False), (None, False), ("", False), ("unknown", False), ("10.0.0", False),
    ("10.0.0.1.2", False), ("::1", False), ("10.999.0.0", True), ("10.0.x.y", True), ("010.0.0.1", True),
    ("10.0.0.1.", True), ("a.b.c.d", False), ("10.x.0.1", False), (" 10.0.0.9", False), ("+10.0.0.1", False),
    ("99999999999999999999.1.1.1", False),
]


def test_is_internal_ip(spark):
    df = spark.createDataFrame(INTERNAL, "ip string, expected boolean")
    got = df.select("expected", is_internal_ip(F.col("ip")).alias("got")).collect()
    assert [r.got for r in got] == [r.expected for r in got]


@pytest.mark.parametrize(
    "ip,number",
    [("1.2.3.4", 16909060), ("0.0.0.0", 0), ("255.255.255.255", 4294967295), ("256.1.1.1", None),
     ("01.2.3.4", None), (" 1.2.3.4", None), ("1.2.3.4\n", None), ("1.2.3", None), (None, None), ("-1.2.3.4", None)],
)
def test_ipv4_number(spark, ip, number):
    assert spark.createDataFrame([(ip,)], "ip string").select(ipv4_number(F.col("ip"))).first()[0] == number


FIREWALL = [
    ("Dropped SRC=203.0.113.9 DST=10.0.0.1", "203.0.113.9", "DENY"),
    ("ACCEPT dst=10.0.0.1 src=203.0.113.9", "10.0.0.1", "ALLOW"),
    ("allow overridden by deny for 999.1.1.1", "999.1.1.1", "DENY"),
    ("disallowed 1234.5.6.7", "234.5.6.7", "ALLOW"),
    ("firmware 10.4.12.1234 block", "10.4.12.123", "UNKNOWN"),
    ("link up", "unknown", "UNKNOWN"),
    ("pass in on em0", "unknown", "UNKNOWN"),
    (None, "unknown", "UNKNOWN"),
]


def test_firewall_words(spark):
    df = spark.createDataFrame(FIREWALL, "line string, ip string, action string")
    rows = df.select("ip", "action", first_ipv4(F.col("line")).alias("gi"), firewall_action(F.col("line")).alias("ga"))
    for r in rows.collect():
        assert (r.gi, r.ga) == (r.ip, r.action)


# failed, requests, port, hour, internal, label, score
LABELS = [
    (10, 100, 22, 12, True, None, 0),
    (11, 11, 22, 12, True, "SSH_RDP_ATTACK", 30),
    (11, 11, 80, 12, False, None, 50),
    (50, 50, 3389, 3, False, "SSH_RDP_ATTACK", 50),
    (51, 51, 22, 12, True, "BRUTE_FORCE", 60),
    (51, 51, None, 12, True, "BRUTE_FORCE", 60),
    (100, 100, 80, 12, False, "BRUTE_FORCE", 80),
    (101, 1001, 80, 12, False, "BRUTE_FORCE", 100),
    (0, 101, 80, 12, True, "PORT_SCAN", 25),
    (0, 1000, 80, 12, False, "PORT_SCAN", 45),
    (0, 1001, 80, 12, False, "DDOS_ATTEMPT", 70),
    (0, 1001, 80, 12, True, "PORT_SCAN", 50),
    (0, 101, 80, 23, True, "OFF_HOURS_ACCESS", 25),
    (0, 1, 80, 5, True, "OFF_HOURS_ACCESS", 0),
    (0, 1, 80, 6, True, None, 0),
    (0, 1, 80, 22, False, None, 20),
    (11, 11, None, 12, True, None, 30),
    (0, 1, 80, None, True, None, 0),
]


def test_labels_and_scores(spark):
    df = spark.createDataFrame(
        LABELS, "f bigint, r bigint, port int, hour int, internal boolean, label string, score int"
    )
    out = df.select(
        "label", "score",
        threat_label(F.col("f"), F.col("r"), F.col("port"), F.col("hour"), F.col("internal")).alias("gl"),
        risk_score(F.col("f"), F.col("r"), F.col("internal")).alias("gs"),
    ).collect()
    for r in out:
        assert (r.gl, r.gs) == (r.label, r.score)


def test_failed_attempt_is_exact(spark):
    df = spark.createDataFrame([("DENY",), ("deny",), (" DENY",), ("DROP",), (None,)], "a string")
    assert [r[0] for r in df.select(failed_attempt(F.col("a"))).collect()] == [1, 0, 0, 0, 0]


def test_severity_and_labels(spark):
    df = spark.createDataFrame([(0,), (39,), (40,), (69,), (70,), (89,), (90,), (100,), (101,), (-1,), (None,)], "s int")
    assert [r[0] for r in df.select(severity_band(F.col("s"))).collect()] == [
        "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL", "CRITICAL", None, None, None]
    names = spark.createDataFrame([("port scan ",), (" Brute Force",), ("off_hours_access",), ("DDOS  ATTEMPT",)], "t string")
    assert [r[0] for r in names.select(normalize_threat_type(F.col("t"))).collect()] == [
        "PORT_SCAN", "BRUTE_FORCE", "OFF_HOURS_ACCESS", "DDOS_ATTEMPT"]


def test_utc_text_is_exact_across_daylight_saving_changes(spark):
    df = spark.sql("select timestamp'2026-03-08 02:26:15.000042' as ts")  # UTC session
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(utc_iso_seconds(F.col("ts")).alias("s"), utc_iso_micros(F.col("ts")).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.s, row.m) == ("2026-03-08T02:26:15Z", "2026-03-08T02:26:15.000042Z")


def test_time_features_do_not_depend_on_session_zone(spark):
    df = spark.sql("select timestamp'2026-03-08 23:30:00' as ts")  # a Sunday, UTC session
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(
            hour_of_day(F.col("ts")).alias("h"), day_of_week(F.col("ts")).alias("d"),
            hour_of_day(F.col("ts"), "Asia/Kolkata").alias("hk"), day_of_week(F.col("ts"), "Asia/Kolkata").alias("dk"),
            utc_iso_seconds(F.col("ts")).alias("iso"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.h, row.d) == (23, 1)
    assert (row.hk, row.dk) == (5, 2)
    assert row.iso == "2026-03-08T23:30:00Z"
