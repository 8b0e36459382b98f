"""Investigation operators against plain Python versions over small, made-up histories."""

import datetime as dt
import ipaddress
import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from nightwatch.operators import beacons, chains, changes, coordination, exposure, ranges, summaries, templates
from nightwatch.plans import investigations
from tests.helpers import at, log_row, logs


def rows_of(df):
    return sorted(tuple(row) for row in df.collect())


# -- attack chains -----------------------------------------------------------------------


def step(offset, seconds, kind, source="203.0.113.9", dest="10.0.0.1"):
    return (offset, at(seconds), source, dest, kind == "scan", kind == "force", kind == "enter")


STEPS = "offset int, timestamp timestamp, source_ip string, destination_ip string, scans boolean, forces boolean, enters boolean"


def expected_chains(steps, span):
    found = []
    for offset, end, source, dest, *_, enters in steps:
        own = [s for s in steps if s[2] == source]
        pairs = [(force[1], scan[1]) for force in own if force[5] and force[3] == dest and force[1] < end
                 for scan in own if scan[4] and scan[1] < force[1] and end - scan[1] <= dt.timedelta(seconds=span)]
        if enters and pairs:
            attack = max(pairs)[0]
            found.append((offset, max(s[1] for s in own if s[4] and s[1] < attack), attack))
    return sorted(found)


@pytest.mark.parametrize("bucket", [None, 7])
def test_attack_chains_match_every_combination(spark, bucket):
    draw = random.Random(5)
    steps = [step(i, draw.randrange(200), draw.choice(["scan", "force", "enter", "enter"]), draw.choice("AB"), draw.choice("xyz"))
             for i in range(150)]
    for span in (5, 20, 3600):
        got = chains.attack_chains(spark.createDataFrame(steps, STEPS), span, bucket)
        assert rows_of(got.select("offset", "scan_at", "attack_at")) == [
            (o, s.replace(tzinfo=None), a.replace(tzinfo=None)) for o, s, a in expected_chains(steps, span)]


def test_attack_chain_from_logs(spark):
    scan = [log_row(i, i, port=1000 + i, dest="10.0.0.7", action="ALLOW") for i in range(11)]
    force = [log_row(100 + i, 100 + i) for i in range(21)]
    enter = [log_row(200, 130, action="ALLOW"), log_row(201, 131, action="ALLOW", dest="10.0.0.2"), log_row(202, 3611, action="ALLOW"),
             log_row(203, 120, action="ALLOW"), log_row(204, 130, action="allow"), log_row(205, 130, action="ALLOW", dest=None)]
    steps = chains.attack_steps(logs(spark, scan + force + enter + enter[:1]), dedupe_by=["partition", "offset"])
    assert [(r.offset, r.scan_at, r.attack_at) for r in chains.attack_chains(steps).collect()] == [
        (200, at(10).replace(tzinfo=None), at(120).replace(tzinfo=None))]


# -- exposure ----------------------------------------------------------------------------


def expected_exposure(connections, first):
    exposed = dict(first)
    while True:
        better = {h: t for s, h, t in sorted(connections, key=lambda c: -c[2]) if s in exposed and exposed[s] < t < exposed.get(h, t + 1)}
        if not better:
            break
        exposed.update(better)
    hops = {}
    for host in sorted(exposed, key=exposed.get):
        before = [hops[s] for s, h, t in connections if h == host and t == exposed[host] and exposed.get(s, t) < t]
        hops[host] = 0 if first.get(host) == exposed[host] else 1 + min(before)
    return sorted((host, exposed[host], hops[host]) for host in exposed)


def test_exposure_follows_connections_in_time(spark):
    for seed in range(3):
        draw = random.Random(seed)
        hosts = [f"h{i}" for i in range(25)]
        connections = [(*draw.sample(hosts, 2), draw.randrange(60)) for _ in range(150)]
        first = {"h0": 5, "h1": 20}
        attacks = spark.createDataFrame([(h, at(t + extra)) for h, t in first.items() for extra in (0, 3)], "source_ip string, timestamp timestamp")
        rows = [log_row(i, t, source=s, dest=h, action="ALLOW") for i, (s, h, t) in enumerate(connections + connections[:5])]
        rows += [log_row(900, 30, source="h0", dest="refused"), log_row(901, 30, source="h0", dest=None, action="ALLOW")]
        got = exposure.trace_exposure(exposure.allowed_connections(logs(spark, rows)), attacks)
        expected = [(h, at(t).replace(tzinfo=None), hops) for h, t, hops in expected_exposure(connections, first)]
        assert rows_of(got) == expected and len(expected) > 5


def test_nothing_is_exposed_without_attacks(spark):
    connections = exposure.allowed_connections(logs(spark, [log_row(1, 1, action="ALLOW")]))
    assert exposure.trace_exposure(connections, spark.createDataFrame([], "source_ip string, timestamp timestamp")).count() == 0


# -- beacons -----------------------------------------------------------------------------


def test_beacon_scores_match_plain_medians(spark):
    draw = random.Random(3)
    times = {("steady", "c"): [i * 1800 for i in range(12)], ("jitter", "c"): [i * 1800 + draw.randrange(100) for i in range(40)],
             ("random", "c"): [draw.randrange(90000) for _ in range(41)], ("few", "c"): range(9)}
    rows = [log_row(i, t, source=s, dest=d) for i, ((s, d), t) in enumerate((pair, t) for pair, own in times.items() for t in own)]
    rows += [log_row(9000 + i, 0, source="few", dest="c") for i in range(5)] + [log_row(9900, 5, source="few", dest=None)]
    expected = []
    for (source, dest), own in times.items():
        own = sorted(set(own))
        gaps = [(b - a) * 1_000_000 for a, b in itertools.pairwise(own)]
        middle = statistics.median_low(gaps)
        if len(own) >= 10:
            expected.append((source, dest, len(own), middle, sum(5 * abs(g - middle) <= middle for g in gaps) / len(gaps)))
    got = {row.source_ip: row for row in beacons.beacon_scores(logs(spark, rows)).collect()}
    assert sorted(tuple(row[c] for c in ("source_ip", "destination_ip", "connections", "interval_us", "steadiness"))
                  for row in got.values()) == sorted(expected)
    assert got["steady"].steadiness == 1 and got["jitter"].steadiness > 0.9 > 0.5 > got["random"].steadiness


# -- behaviour changes -------------------------------------------------------------------


def expected_changes(values, margin):
    """(day, since, found, peak, excess) for one source's {(day, hour): value}, trying every run of hours."""
    found = []
    for day in sorted({d for d, _ in values})[1:]:
        peak = max(v for (d, _), v in values.items() if d < day)
        for hour in range(24):
            sums = [(sum(values.get((day, h), 0) - peak for h in range(since, hour + 1)), since) for since in range(hour + 1)]
            excess, since = max(sums)
            if excess > peak + margin:
                found.append((day, since, hour, peak, excess))
                break
    return found


def test_behavior_changes_match_every_run_of_hours(spark):
    draw, start = random.Random(8), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    values = {name: {(d, h): draw.randrange(30 if d < 4 else 70) for d in range(8) for h in range(24) if draw.random() < 0.5}
              for name in ("a", "b", "c")}
    values["same"] = {(d, 5): 1000 for d in range(8)}
    rows = [(name, start + dt.timedelta(days=d, hours=h), v, 0, 1, 1, None) for name, own in values.items() for (d, h), v in own.items()]
    profiles = spark.createDataFrame(rows, "source_ip string, window_start timestamp, events long, failures long, distinct_ports long, "
                                           "distinct_destinations long, total_bytes long")
    expected = [(name, (start + dt.timedelta(days=d)).date(), "events", *((start + dt.timedelta(days=d, hours=h)).replace(tzinfo=None) for h in (since, found)), peak, excess)
                for name, own in values.items() for d, since, found, peak, excess in expected_changes(own, 20)]
    got = changes.behavior_changes(profiles).select("source_ip", "day", "measure", "changed_at", "found_at", "peak", "excess")
    assert rows_of(got) == sorted(expected) and expected


# -- coordinated sources -----------------------------------------------------------------


def test_coordinated_sources_match_all_pairs(spark):
    draw = random.Random(2)
    targets = {}
    for group in range(40):
        base = [(f"10.0.{group}.{i}", 22) for i in range(draw.choice([3, 5, 12]))]
        for member in range(3):
            own = {t for t in base if draw.random() < 0.85} | {(f"10.9.9.{draw.randrange(9)}", 80)}
            targets[f"s{group}-{member}"] = own
    targets |= {"twin-a": {("x", p) for p in range(5)}, "twin-b": {("x", p) for p in range(5)}, "small": {("x", 1), ("x", 2)}}
    rows = [log_row(i, i, source=s, dest=d, port=p) for i, (s, (d, p)) in enumerate((s, t) for s, own in targets.items() for t in sorted(own) * 2)]
    rows += [log_row(90000, 1, source="small", dest="x", port=3, action="ALLOW"), log_row(90001, 1, source="small", dest="x", port=None)]
    expected = {}
    for (a, ta), (b, tb) in itertools.combinations(sorted(targets.items()), 2):
        if min(len(ta), len(tb)) >= 3 and len(ta & tb) / len(ta | tb) >= 0.5:
            expected[a, b] = (len(ta & tb), len(ta & tb) / len(ta | tb))
    got = {(r.source_a, r.source_b): (r.shared_targets, r.similarity) for r in coordination.coordinated_sources(logs(spark, rows)).collect()}
    assert got.items() <= expected.items() and len(got) >= 0.95 * len(expected) > 20
    assert got["twin-a", "twin-b"] == (5, 1.0)


# -- message templates -------------------------------------------------------------------


def test_message_templates(spark):
    seen = [at(i).replace(tzinfo=None) for i in range(8)]
    texts = ["deny tcp 10.0.0.1 user bob", "deny  tcp\t192.168.17.200 user eve", "deny tcp 7.7.7.7 user deny bob-x", "", None, " \t",
             "boot", "deny tcp 1.2.3.4 user *"]
    lines = spark.createDataFrame([(i, at(i), text) for i, text in enumerate(texts)], "line_id long, ingest_time timestamp, line string")
    named = templates.with_templates(lines, 60)
    assert [row.template for row in named.orderBy("line_id").collect()] == ["deny tcp #.#.#.# user *"] * 3 + ["*", "deny tcp #.#.#.# user *"]
    assert rows_of(templates.template_report(named)) == [("*", 1, seen[6], seen[6]), ("deny tcp #.#.#.# user *", 4, seen[0], seen[7])]
    assert templates.with_templates(lines.where("line_id = 3")).count() == 0


# -- daily summaries ---------------------------------------------------------------------


def made_up_threats(spark, days=12, sources=3000):
    draw = random.Random(4)
    rows = [(0, i, at(86400 * draw.randrange(days)), f"s{draw.randrange(sources)}", draw.choice([0, 10, 30, 70, 100])) for i in range(20000)]
    return rows, spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, source_ip string, risk_score int")


def test_ranges_of_days_from_merged_summaries(spark):
    rows, threats = made_up_threats(spark)
    got = summaries.range_summaries(summaries.daily_summaries(threats), (1, 7, 30, 7)).collect()
    assert len(got) == 12 * 3
    for row in got:
        own = [r for r in rows if 0 <= (row.day - r[2].date()).days < row.span_days]
        scores, distinct = sorted(r[4] for r in own), len({r[3] for r in own})
        assert row.threats == len(own) and abs(row.est_sources - distinct) <= max(1, 0.05 * distinct)
        assert row.score_p50 == scores[-(-len(own) // 2) - 1] and row.score_p95 == scores[-(-len(own) * 95 // 100) - 1]


def test_only_changed_days_are_written_again(spark, scratch, monkeypatch):
    _, threats = made_up_threats(spark, days=3, sources=50)
    target = scratch + "/summaries"

    def summed_up(rows):
        monkeypatch.setattr(investigations.detection, "threats", lambda *_: rows)
        got = rows_of(investigations.threat_range_summary(spark, "", target, (1, 2)))
        return got, {r.event_date.day: r.name for r in spark.read.parquet(target).select("event_date", F.input_file_name().alias("name")).collect()}

    before, files = summed_up(threats)
    assert summed_up(threats) == (before, files)
    less = threats.where("not (timestamp = timestamp'2026-03-03 12:00:00Z' and risk_score = 100) and timestamp < timestamp'2026-03-04'")
    after, renewed = summed_up(less)
    assert renewed[2] == files[2] and renewed[3] != files[3] and 4 not in renewed
    assert after == rows_of(summaries.range_summaries(summaries.daily_summaries(less), (1, 2)))


# -- address ranges and blocks -----------------------------------------------------------


def test_nested_ranges_become_disjoint(spark):
    draw = random.Random(6)
    top = 5 << 16
    rows = [(start, min(start + width, top - 1), draw.choice(["AA", "BB", None]))
            for start, width in ((draw.randrange(top), int(2 ** draw.uniform(0, 18))) for _ in range(60))]
    rows += [(0xFFFF0000, 0xFFFFFFFF, "ZZ"), (9, 3, "XX"), (65536, 131071, "CC"), (131072, 196607, "CC")]
    owner = {}
    for start, end, country in sorted((r for r in rows if r[0] <= r[1] < top), key=lambda r: (r[0] - r[1], -r[0])):
        owner.update(dict.fromkeys(range(start, end + 1), country))
    expected, last = [], None
    for address in sorted(owner):
        if last and last[1] + 1 == address and last[2] == owner[address]:
            last[1] = address
        else:
            expected.append(last := [address, address, owner[address]])
    got = ranges.disjoint_ranges(spark.createDataFrame(rows, "ip_start long, ip_end long, country string")).orderBy("ip_start").collect()
    assert [[r.ip_start, r.ip_end, r.country] for r in got] == [*expected, [0xFFFF0000, 0xFFFFFFFF, "ZZ"]]


def test_address_blocks_are_the_fewest(spark):
    draw = random.Random(7)
    start = int(ipaddress.ip_address("198.18.0.0"))
    numbers = {start + draw.randrange(300) for _ in range(400)} | set(range(start + 65530, start + 4 * 65536 + 3)) | {0, 2**32 - 1}
    held = spark.range(start + 65530, start + 4 * 65536 + 3).toDF("number").union(
        spark.createDataFrame([(n,) for n in numbers if not start + 65530 <= n < start + 4 * 65536 + 3], "number long"))
    got = ranges.address_blocks(held.select("number", F.lit(2).cast("long").alias("threats"), F.col("number").alias("last_seen"))).collect()
    expected = list(ipaddress.collapse_addresses(ipaddress.ip_network(n) for n in numbers))
    assert sorted(r.block for r in got) == sorted(map(str, expected))
    for row in got:
        block = ipaddress.ip_network(row.block)
        assert (row.addresses, row.threats, row.last_seen) == (block.num_addresses, 2 * block.num_addresses, int(block[-1]))
