import datetime as dt

from pyspark.sql import functions as F

from nightwatch.operators import geo, textlogs
from nightwatch.plans.textlogs import firewall_threats, web_login_attacks, web_scans

UTC = dt.timezone.utc

ACCESS = [
    (1, '203.0.113.9 - - [02/Mar/2026:10:00:00 +0000] "POST /login HTTP/1.1" 401 512'),
    (2, '203.0.113.9 - bob [02/Mar/2026:11:00:00 +0100] "GET /a?q=1 HTTP/1.1" 403 - "-" "curl/8.4.0"'),
    (3, '2001:db8::1 - - [01/Mar/2026:21:00:00 -0800] "GET / HTTP/1.1" 200 10'),
    (4, '10.0.0.1 - - [30/Feb/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 10'),
    (5, '10.0.0.1 - - [-] "GET / HTTP/1.1" 200 10'),
    (6, ' 10.0.0.1 - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 10'),
    (7, '10.0.0.1 - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200'),
    (8, '10.0.0.1 - - [02/Mar/2026:10:00:00 +0000] "GET /' + "A" * 5000 + ' HTTP/1.1" 404 1 "-" "x"'),
    (9, None),
    (10, ""),
    (11, '10.0.0.1 - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 10 "-"'),
]


def test_access_lines(spark):
    df = spark.createDataFrame(ACCESS, "line_id bigint, line string")
    got = {r.line_id: r for r in textlogs.parse_access_lines(df).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 8}
    assert (got[1].action, got[1].log_level, got[1].status, got[1].bytes) == ("DENY", "WARN", 401, 512)
    assert got[2].timestamp == dt.datetime(2026, 3, 2, 10, 0) and got[2].bytes is None
    assert got[3].timestamp == dt.datetime(2026, 3, 2, 5, 0) and got[3].source_ip == "2001:db8::1"
    assert got[4].timestamp is None and got[5].timestamp is None
    assert got[8].message.startswith("GET /AAAA")


def test_web_detectors(spark):
    base = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
    rows = []
    for i in range(12):
        t = (base + dt.timedelta(seconds=i)).strftime("%d/%b/%Y:%H:%M:%S +0000")
        rows.append((i, f'198.18.2.1 - - [{t}] "GET /probe{i} HTTP/1.1" 404 1'))
        rows.append((100 + i, f'198.18.2.2 - - [{t}] "POST /login HTTP/1.1" 401 1'))
    df = spark.createDataFrame(rows, "line_id bigint, line string")
    scans = web_scans(df).collect()
    assert sorted(r.distinct_paths for r in scans) == [11, 12]
    logins = web_login_attacks(df).collect()
    assert sorted(r.failures_5min for r in logins) == [11, 12]


def test_firewall_threats_never_remote_access(spark):
    rows = [(i, dt.datetime(2026, 3, 2, 12, 0, i), "fw", f"DROP src=203.0.113.5 dport=22 seq {i}") for i in range(55)]
    df = spark.createDataFrame(rows, "line_id bigint, ingest_time timestamp, collector string, line string")
    got = {r.line_id: r for r in firewall_threats(df).collect()}
    assert min(got) == 50 and got[54].threat_type == "BRUTE_FORCE" and got[54].risk_score == 80


def test_range_lookup(spark):
    ranges = spark.createDataFrame(
        [(16909056, 16909311, "AA"), (16973824, 17039615, "BB"), (3221225984, 3221226239, "ZZ")],
        "ip_start bigint, ip_end bigint, country string",
    )
    addrs = spark.createDataFrame(
        [("1.2.3.4",), ("1.3.0.1",), ("1.3.255.255",), ("1.4.0.0",), ("1.2.4.0",), ("192.0.2.5",), ("10.0.0.1",),
         ("01.2.3.4",), (None,)],
        "source_ip string",
    )
    out = geo.with_country(addrs, ranges, keep_number=True)
    got = {r.source_ip: r.country for r in out.collect()}
    assert got == {"1.2.3.4": "AA", "1.3.0.1": "BB", "1.3.255.255": "BB", "1.4.0.0": "BB", "1.2.4.0": None,
                   "192.0.2.5": "ZZ", "10.0.0.1": None, "01.2.3.4": None, None: None}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "BroadcastHashJoin" in plan
    big = geo.with_country(addrs, ranges, broadcast_limit=0)
    assert {r.source_ip: r.country for r in big.collect()} == got
    assert big.where(F.col("source_ip") == "1.2.3.4").count() == 1
