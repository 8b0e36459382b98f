"""Per-row metrics over trailing (or leading) event-time ranges.

Each metric answers, for every row at time ``t``, a question about the rows of
the same key whose time lies in ``[t - W, t]`` (or ``[t, t + W]``), both ends
inclusive, so rows at equal times count each other.

Plan shape
----------
All metrics of one call share a single shuffle on ``(keys, time bucket)``.
A bucket is ``bucket_seconds`` long, and every row is also copied, as
context carrying only the columns the metrics read, into each later bucket
whose rows can reach back to it (the next bucket when buckets are at least
``W`` long, several when they are shorter).  A hot key - a flood source with a
large share of all traffic - is thereby split over as many tasks as it has
buckets, instead of landing in one task; context costs about
``W / bucket_seconds`` extra narrow rows per row.  Shorter buckets cut a
dominant source into smaller tasks at the price of more copies.

Inside a bucket every count is the difference of two running totals over
``RANGE`` frames that start at the partition's beginning:

``count[t - W, t] = C(time <= t) - C(time < t - W)``

Spark evaluates such frames in one pass, unlike sliding frames, which it
re-aggregates at every row (rows x frame size on a flood).

Exact distinct counts use runs: per key and value, consecutive occurrences at
most ``W`` apart form a run, during which the value is active.  The number of
distinct values at ``t`` is the number of runs started by ``t`` minus the
number of runs whose last occurrence is before ``t - W``; both are running
totals again.  Null values never start a run.

Replayed copies of a record can be removed inside the same stage
(``dedupe_by``): copies are identical, so they land in the same bucket next to
each other in time order.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightwatch.functions.time import MICROS_PER_SECOND

_TS = "__ts_us"
_BUCKET = "__bucket"
_CONTEXT = "__context"

#: Bytes of stored input for each task of a large shuffle.  Tasks sort their rows several times, so they hold many times that.
TASK_INPUT_BYTES = 8 << 20


@dataclass(frozen=True)
class Count:
    """Rows (or rows where ``when`` holds) of the same key within the range.

    ``extra_keys`` narrows the key further, e.g. to a source and destination
    pair; such a count is only defined on rows where ``when`` holds.
    """

    name: str
    seconds: int
    when: Column | None = None
    extra_keys: tuple[str, ...] = field(default_factory=tuple)


@dataclass(frozen=True)
class Distinct:
    """Distinct non-null values of ``column`` among rows of the same key within the range."""

    name: str
    seconds: int
    column: str


def default_bucket_seconds(longest_range: int) -> int:
    """Bucket length used when none is given: four ranges, at least one minute."""
    return max(4 * longest_range, 60)


def shuffle_tasks(df: DataFrame) -> int | None:
    """Tasks that a shuffle of ``df`` needs to keep each one small, or None where the session's number is enough.

    The session's number is fixed, so with it the rows of a task would grow with the input.
    """
    files, spark = [unquote(file) for file in df.inputFiles()], df.sparkSession
    if not files:
        return None
    stored = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] or 0
    tasks = -(-stored // TASK_INPUT_BYTES)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def time_slices(base: DataFrame, keys: list[str], context_us: int, bucket_us: int, needed: set[str],
                direction: str = "trailing") -> DataFrame:
    """``base`` (with ``__ts_us``) shuffled by ``keys`` and ``__bucket``, a time slice of ``bucket_us``.

    Each row also goes, as ``__context``, to every later (trailing) or earlier
    (leading) bucket whose rows can reach it within ``context_us``.  Context rows
    carry only the ``needed`` columns.
    """
    base = base.withColumn(_BUCKET, F.floor(F.col(_TS) / F.lit(bucket_us)).cast("bigint"))
    into_bucket = F.col(_TS) - F.col(_BUCKET) * F.lit(bucket_us)
    reach = -(-context_us // bucket_us)
    options = [F.lit(0)]
    for j in range(1, reach + 1):
        if direction == "trailing":
            needed_by = into_bucket >= F.lit(j * bucket_us - context_us)
            options.append(F.when(needed_by, F.lit(j)))
        else:
            needed_by = into_bucket < F.lit(context_us - (j - 1) * bucket_us)
            options.append(F.when(needed_by, F.lit(-j)))
    shifts = F.array_compact(F.array(*options))
    doubled = base.select("*", F.explode(shifts).alias("__shift"))
    is_context = F.col("__shift") != 0
    projected = [
        F.col(c) if c in needed or c == _TS else F.when(~is_context, F.col(c)).alias(c)
        for c in base.columns
        if c != _BUCKET
    ]
    rows = doubled.select(
        *projected, (F.col(_BUCKET) + F.col("__shift")).alias(_BUCKET), is_context.alias(_CONTEXT)
    )
    by, tasks = [F.col(c) for c in [*keys, _BUCKET]], shuffle_tasks(base)
    return rows.repartition(tasks, *by) if tasks else rows.repartition(*by)


def rolling_metrics(
    df: DataFrame,
    keys: list[str],
    metrics: list[Count | Distinct],
    *,
    ts: str = "timestamp",
    direction: str = "trailing",
    bucket_seconds: int | None = None,
    dedupe_by: list[str] | None = None,
) -> DataFrame:
    """Add one column per metric to every row of ``df`` with a non-null ``ts``.

    Rows with a null time are not in any range and are dropped.  ``dedupe_by``
    names columns that identify a row; repeated rows are removed first.
    """
    if direction not in ("trailing", "leading"):
        raise ValueError("direction must be 'trailing' or 'leading'")
    longest = max(m.seconds for m in metrics)
    bucket = bucket_seconds or default_bucket_seconds(longest)
    if bucket <= 0:
        raise ValueError("bucket_seconds must be positive")
    bucket_us = bucket * MICROS_PER_SECOND
    context_us = longest * MICROS_PER_SECOND

    needed = set(keys) | set(dedupe_by or [])
    for m in metrics:
        if isinstance(m, Count):
            needed |= set(m.extra_keys)
        else:
            needed.add(m.column)

    conditions = {}
    base = df.where(F.col(ts).isNotNull()).withColumn(_TS, F.unix_micros(F.col(ts)))
    for i, m in enumerate(metrics):
        if isinstance(m, Count) and m.when is not None:
            name = f"__when{i}"
            base = base.withColumn(name, F.coalesce(m.when, F.lit(False)).cast("int"))
            conditions[m.name] = name
            needed.add(name)
    rows = time_slices(base, keys, context_us, bucket_us, needed, direction)
    part = [*keys, _BUCKET]

    if dedupe_by:
        order = Window.partitionBy(*part).orderBy(_TS, *dedupe_by, _CONTEXT)
        same = None
        for c in dedupe_by + [_CONTEXT]:
            eq = F.lag(F.col(c)).over(order).eqNullSafe(F.col(c))
            same = eq if same is None else same & eq
        rows = rows.withColumn("__dup", F.coalesce(same, F.lit(False))).where(~F.col("__dup")).drop("__dup")

    def frame(keys_: list[str], upper_us: int) -> Window:
        return Window.partitionBy(*keys_).orderBy(_TS).rangeBetween(Window.unboundedPreceding, upper_us)

    # Frame bounds of "up to the range end" and "before the range start".
    if direction == "trailing":
        upto, before = 0, lambda w: -w - 1
    else:
        upto, before = None, lambda w: -1

    out = rows
    for m in metrics:
        w_us = m.seconds * MICROS_PER_SECOND
        hi = upto if upto is not None else w_us
        lo = before(w_us)
        if isinstance(m, Count):
            keys_ = part + list(m.extra_keys)
            value = F.col(conditions[m.name]) if m.name in conditions else F.lit(1)
            total = F.sum(value)
            result = F.coalesce(total.over(frame(keys_, hi)), F.lit(0)) - F.coalesce(
                total.over(frame(keys_, lo)), F.lit(0)
            )
            out = out.withColumn(m.name, result.cast("bigint"))
        else:
            runs = Window.partitionBy(*part, m.column).orderBy(_TS)
            val = F.col(m.column)
            prev_ts = F.lag(_TS).over(runs)
            next_ts = F.lead(_TS).over(runs)
            starts = f"__start_{m.name}"
            ends = f"__end_{m.name}"
            out = out.withColumn(
                starts, F.when(val.isNotNull() & (prev_ts.isNull() | (F.col(_TS) - prev_ts > w_us)), 1).otherwise(0)
            ).withColumn(
                ends, F.when(val.isNotNull() & (next_ts.isNull() | (next_ts - F.col(_TS) > w_us)), 1).otherwise(0)
            )
            started = F.coalesce(F.sum(starts).over(frame(part, hi)), F.lit(0))
            ended = F.coalesce(F.sum(ends).over(frame(part, lo)), F.lit(0))
            out = out.withColumn(m.name, (started - ended).cast("bigint")).drop(starts, ends)

    helper = [c for c in out.columns if c.startswith("__")]
    return out.where(~F.col(_CONTEXT)).drop(*helper)
