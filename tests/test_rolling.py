import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightwatch.operators import rolling
from nightwatch.operators.rolling import Count, Distinct, rolling_metrics
from tests.helpers import at, log_row, logs


def _metric(spark, rows, metrics, **kwargs):
    df = rolling_metrics(logs(spark, rows), ["source_ip"], metrics, **kwargs)
    return {r.offset: r for r in df.collect()}


def test_frame_edges_and_ties(spark):
    rows = [log_row(i, s) for i, s in enumerate([0, 100, 300, 301])]
    rows += [log_row(10, 1000), log_row(11, 1300.000001), log_row(12, 2000), log_row(13, 2000)]
    trailing = _metric(spark, rows, [Count("n", 300)])
    leading = _metric(spark, rows, [Count("n", 300)], direction="leading")
    assert [trailing[i].n for i in range(4)] == [1, 2, 3, 3]
    assert [leading[i].n for i in range(4)] == [3, 3, 2, 1]
    assert (trailing[10].n, trailing[11].n) == (1, 1)
    assert (trailing[12].n, trailing[13].n) == (2, 2)


def test_null_times_are_left_out(spark):
    rows = [log_row(1, 0), (0, 2, None, "203.0.113.9", None, 1, 22, "TCP", "DENY", 1, "W", "m", at(0), None, None, False)]
    assert set(_metric(spark, rows, [Count("n", 300)])) == {1}


def test_replayed_rows_count_once(spark):
    rows = [log_row(1, 0), log_row(1, 0), log_row(2, 1)]
    got = _metric(spark, rows, [Count("n", 300)], dedupe_by=["partition", "offset"])
    assert sorted((k, v.n) for k, v in got.items()) == [(1, 1), (2, 2)]


def _brute(rows, seconds, direction, distinct):
    out = {}
    for r in rows:
        t = r[2]
        same = [o for o in rows if o[3] == r[3]]
        if direction == "trailing":
            inside = [o for o in same if (t - o[2]).total_seconds() * 1e6 <= seconds * 1e6 and o[2] <= t]
        else:
            inside = [o for o in same if (o[2] - t).total_seconds() * 1e6 <= seconds * 1e6 and o[2] >= t]
        out[r[1]] = len({o[6] for o in inside if o[6] is not None}) if distinct else len(inside)
    return out


events = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=900),
        st.sampled_from(["a", "b", "c"]),
        st.one_of(st.none(), st.integers(min_value=1, max_value=6)),
        st.sampled_from([0, 0.5, 0.000001]),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=40, deadline=None)
@given(events, st.sampled_from(["trailing", "leading"]), st.sampled_from([7, 25, 60, 240, 7200]))
def test_matches_brute_force(spark, evs, direction, bucket):
    rows = [log_row(i, s + frac, source=src, port=port) for i, (s, src, port, frac) in enumerate(evs)]
    random.Random(len(rows)).shuffle(rows)
    got = _metric(
        spark, rows, [Count("n", 60), Distinct("d", 60, "destination_port")],
        direction=direction, bucket_seconds=bucket,
    )
    expect_n = _brute(rows, 60, direction, False)
    expect_d = _brute(rows, 60, direction, True)
    assert {k: v.n for k, v in got.items()} == expect_n
    assert {k: v.d for k, v in got.items()} == expect_d


def test_result_does_not_depend_on_partitioning(spark):
    rows = [log_row(i, (i * 7) % 500, source=f"s{i % 3}", port=i % 13) for i in range(300)]
    a = rolling_metrics(logs(spark, rows), ["source_ip"], [Count("n", 300), Distinct("d", 60, "destination_port")])
    b = rolling_metrics(
        logs(spark, rows).repartition(7), ["source_ip"], [Count("n", 300), Distinct("d", 60, "destination_port")],
        bucket_seconds=300,
    )
    cols = ["offset", "n", "d"]
    assert sorted(a.select(cols).collect()) == sorted(b.select(cols).collect())


def test_hot_key_is_split_over_buckets(spark):
    rows = [log_row(i, i * 0.5, source="198.51.100.77", port=443) for i in range(2000)]
    df = rolling_metrics(logs(spark, rows), ["source_ip"], [Count("n", 60)], bucket_seconds=120)
    assert df.agg(F.max("n")).first()[0] == 121
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_large_input_gets_more_tasks(spark, scratch, monkeypatch):
    rows = [log_row(i, i * 9, source=f"s{i % 7}", port=i % 5) for i in range(400)]
    stored = f"{scratch}/two words%20"  # listed files come back with such names encoded
    logs(spark, rows).write.parquet(stored)
    metrics = [Count("n", 300), Distinct("d", 60, "destination_port")]
    few = rolling_metrics(spark.read.parquet(stored), ["source_ip"], metrics)
    monkeypatch.setattr(rolling, "TASK_INPUT_BYTES", 500)
    many = rolling_metrics(spark.read.parquet(stored), ["source_ip"], metrics)
    assert many.rdd.getNumPartitions() > 4 >= few.rdd.getNumPartitions()
    cols = ["offset", "n", "d"]
    assert sorted(few.select(cols).collect()) == sorted(many.select(cols).collect())
