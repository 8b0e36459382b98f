from nightwatch.functions.rules import LabelLimits
from nightwatch.operators import detect
from tests.helpers import log_row, logs


def _n(df):
    return df.count()


def test_brute_force_threshold(spark):
    twenty = [log_row(i, i) for i in range(20)]
    assert _n(detect.detect_brute_force(logs(spark, twenty))) == 0
    twentyone = twenty + [log_row(20, 20)]
    hit = detect.detect_brute_force(logs(spark, twentyone)).collect()
    assert [(r.offset, r.failures_5min, r.threat_type) for r in hit] == [(20, 21, "BRUTE_FORCE")]
    other_dest = twenty + [log_row(20, 20, dest="10.0.0.2")]
    assert _n(detect.detect_brute_force(logs(spark, other_dest))) == 0
    null_dests = [log_row(i, i, dest=None) for i in range(21)]
    assert _n(detect.detect_brute_force(logs(spark, null_dests))) == 1
    allowed = twenty + [log_row(20, 20, action="ALLOW")]
    assert _n(detect.detect_brute_force(logs(spark, allowed))) == 0


def test_port_scan_and_wide_scan(spark):
    ten = [log_row(i, i, port=1000 + i) for i in range(10)] + [log_row(10, 10, port=None)]
    assert _n(detect.detect_port_scan(logs(spark, ten))) == 0
    eleven = ten + [log_row(11, 11, port=2000)]
    assert [r.unique_ports for r in detect.detect_port_scan(logs(spark, eleven)).collect()] == [11]
    wide = [log_row(i, i * 0.5, port=i + 1) for i in range(100)]
    assert _n(detect.detect_wide_scan(logs(spark, wide))) == 0
    wide.append(log_row(100, 50.0, port=5000))
    assert _n(detect.detect_wide_scan(logs(spark, wide))) == 1


def test_flood_threshold(spark):
    five_hundred = [log_row(i, i * 0.1, action="ALLOW", internal=True) for i in range(500)]
    assert _n(detect.detect_flood(logs(spark, five_hundred))) == 0
    more = five_hundred + [log_row(500, 50.0, action="ALLOW", internal=True)]
    hit = detect.detect_flood(logs(spark, more)).collect()
    assert [(r.requests_per_min, r.threat_type) for r in hit] == [(501, "DDOS_ATTEMPT")]


def test_login_bursts_cross_destinations(spark):
    rows = [log_row(i, i, dest=f"10.0.0.{i}") for i in range(11)]
    hit = detect.detect_login_bursts(logs(spark, rows)).collect()
    assert [(r.offset, r.failures_5min) for r in hit] == [(10, 11)]


def test_rare_night_access(spark):
    rows = [log_row(1, 3600 * 14, source="192.0.2.7"), log_row(2, 3600 * 14 + 60, source="192.0.2.7")]
    rows += [log_row(10 + i, 3600 * 14 + 3600 + i, source="10.0.0.5") for i in range(6)]
    rows[0] = log_row(1, 3600 * 14 + 0.5, source="192.0.2.7")
    # 12:00 base + 14 h = 02:00 next day
    got = detect.detect_rare_night_access(logs(spark, rows)).collect()
    assert sorted((r.offset, r.baseline_events) for r in got) == [(1, 2), (2, 2)]
    edge = [log_row(1, 3600 * 16, source="192.0.2.8"), log_row(2, 3600 * 16 - 0.000001, source="192.0.2.9")]
    assert [r.offset for r in detect.detect_rare_night_access(logs(spark, edge)).collect()] == [2]


def test_classifier_precedence_and_all_rules(spark):
    # 51 DENY rows to port 22 from an external source within a minute, at 12:00.
    rows = [log_row(i, i) for i in range(51)]
    threats = {r.offset: r for r in detect.detect_threats(logs(spark, rows)).collect()}
    assert threats[10].threat_type == "SSH_RDP_ATTACK" and threats[10].risk_score == 50
    assert threats[50].threat_type == "BRUTE_FORCE" and threats[50].failed_count == 51
    assert 9 not in threats
    every = {r.offset: r for r in detect.detect_all_rules(logs(spark, rows)).collect()}
    assert every[50].rules == ["brute_force", "classifier", "login_bursts"]
    assert every[10].rules == ["classifier", "login_bursts"]
    assert 9 not in every


def test_off_hours_threat_at_score_zero(spark):
    rows = [log_row(1, -3600 * 9, source="10.0.0.3", action="ALLOW", internal=True)]
    got = detect.detect_threats(logs(spark, rows)).collect()
    assert [(r.threat_type, r.risk_score) for r in got] == [("OFF_HOURS_ACCESS", 0)]


def test_changed_limit_changes_the_label(spark):
    rows = logs(spark, [log_row(i, i, port=443, action="ALLOW") for i in range(8)])
    assert detect.detect_threats(rows).count() == 0
    found = detect.detect_threats(rows, limits=LabelLimits(busy_requests=5)).collect()
    assert [(r.offset, r.threat_type) for r in sorted(found, key=lambda r: r.offset)] == [(5, "PORT_SCAN"), (6, "PORT_SCAN"), (7, "PORT_SCAN")]
