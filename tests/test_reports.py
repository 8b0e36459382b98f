import datetime as dt

from nightwatch.operators import alerts, reports

STORE = (
    "threat_id bigint, detected_at timestamp, source_ip string, destination_ip string, threat_type string, "
    "risk_score int, details string, detector string"
)


def _store(spark):
    t = dt.datetime(2026, 3, 8, 12, 0)
    rows = [
        (1, t, "10.0.0.1", None, "port scan ", 25, "made-up", "port_scan"),
        (1, t, "10.0.0.1", None, "port scan ", 25, "made-up", "port_scan"),
        (2, t, "10.0.0.2", "10.0.0.9", "BRUTE_FORCE", 80, None, "classifier"),
        (3, t, None, None, "Brute Force", 95, "made-up", "classifier"),
        (4, t - dt.timedelta(hours=24), "10.0.0.2", None, "DDOS_ATTEMPT", 70, "made-up", "flood"),
        (5, t - dt.timedelta(hours=23, minutes=59), "10.0.0.3", None, "DDOS_ATTEMPT", None, "made-up", "flood"),
    ]
    return spark.createDataFrame(rows, STORE)


THREATS = (
    "timestamp timestamp, source_ip string, destination_ip string, is_internal_ip boolean, threat_type string, "
    "risk_score int"
)


def _threats(spark):
    t = dt.datetime(2026, 3, 2, 10, 1)
    rows = [
        (t, "1.1.1.1", "10.0.0.9", False, "BRUTE_FORCE", 80),
        (t + dt.timedelta(minutes=1), "1.1.1.1", "10.0.0.9", False, "BRUTE_FORCE", 95),
        (t + dt.timedelta(minutes=5), "1.1.1.1", "10.0.0.9", False, "BRUTE_FORCE", 75),
        (t, "10.0.0.3", "10.0.0.8", True, "PORT_SCAN", 25),
        (t, "10.0.0.4", None, True, "PORT_SCAN", 45),
    ]
    return spark.createDataFrame(rows, THREATS)


def test_threat_reports(spark):
    threats = _threats(spark)
    sev = {(r.threat_type, r.severity): (r.threats, r.sources, r.external)
           for r in reports.daily_severity_report(threats).collect()}
    assert sev == {("BRUTE_FORCE", "HIGH"): (2, 1, 2), ("BRUTE_FORCE", "CRITICAL"): (1, 1, 1),
                   ("PORT_SCAN", "LOW"): (1, 1, 0), ("PORT_SCAN", "MEDIUM"): (1, 1, 0)}
    top = [(r.rank, r.destination_ip, r.threats, r.max_score) for r in reports.top_targets(threats, 5).collect()]
    assert top == [(1, "10.0.0.9", 3, 95), (2, "10.0.0.8", 1, 25)]
    roll = {(r.level, r.threat_type, r.is_internal_ip): (r.threats, r.score_sum)
            for r in reports.threat_rollup(threats).collect()}
    assert roll[("total", None, None)] == (5, 320)
    assert roll[("type", "PORT_SCAN", None)] == (2, 70)
    assert roll[("detail", "BRUTE_FORCE", False)] == (3, 250)


def test_alert_outbox(spark):
    channels = spark.createDataFrame(
        [(1, "webhook", "https://hooks.example.com/a", True, 70), (2, " Email", " soc@example.com ", None, None),
         (3, "email", "soc@example.com", True, 90), (4, "webhook", "https://hooks.example.com/old", False, 0)],
        "channel_id bigint, channel string, target string, enabled boolean, min_score int",
    )
    out = alerts.build_alerts(_threats(spark), channels)
    got = {(r.bucket_start.minute, r.channel, r.target): (r.events, r.max_score) for r in out.collect()}
    assert got == {(0, "webhook", "https://hooks.example.com/a"): (2, 95), (0, "email", "soc@example.com"): (2, 95),
                   (5, "webhook", "https://hooks.example.com/a"): (1, 75), (5, "email", "soc@example.com"): (1, 75)}
    records = alerts.alert_records(out)
    first = records.orderBy("alert_id").first()
    assert first.alert_id == "1.1.1.1|BRUTE_FORCE|2026-03-02T10:00:00Z|email|soc@example.com"
    assert alerts.unpublished(records, records).count() == 0


def test_incidents_split_on_five_minute_gaps(spark):
    t = dt.datetime(2026, 3, 2, 10, 0)
    rows = [
        (t, "1.1.1.1", "10.0.0.9", False, "BRUTE_FORCE", 80),
        (t + dt.timedelta(minutes=4, seconds=59), "1.1.1.1", "10.0.0.9", False, "BRUTE_FORCE", 90),
        (t + dt.timedelta(minutes=9, seconds=59), "1.1.1.1", "10.0.0.9", False, "BRUTE_FORCE", 70),
        (t + dt.timedelta(minutes=15), "1.1.1.1", "10.0.0.9", False, "BRUTE_FORCE", 60),
        (t + dt.timedelta(minutes=9, seconds=59), "1.1.1.1", "10.0.0.9", False, "PORT_SCAN", 25),
    ]
    # A gap of exactly five minutes continues; 5:01 does not.  Buckets of two minutes force merges across edges.
    df = spark.createDataFrame(rows, THREATS)
    for bucket in (3600, 120):
        got = reports.threat_incidents(df, bucket_seconds=bucket).orderBy("threat_type", "first_seen").collect()
        assert [(r.threat_type, r.events, r.max_score) for r in got] == [
            ("BRUTE_FORCE", 3, 90), ("BRUTE_FORCE", 1, 60), ("PORT_SCAN", 1, 25)]
