"""Threat store connectors: date-partitioned files and a relational table.

Files: threats are written partitioned by ``event_date`` (UTC date), with
dynamic partition overwrite, so a rerun replaces exactly the dates it
processed and reports prune by day.  Streams use the file sink, whose commit
log makes replayed micro-batches invisible.

Relational: rows are written in parallel into a staging table, then one
transaction deletes target rows with the same keys and inserts the staged
rows.  Replaying a batch therefore leaves the table unchanged, and rows with
other keys are kept.  Reads are split into time slices, one per task, each
pushed to the store as a ``WHERE`` clause.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightwatch.functions.time import utc_date
from nightwatch.session import materialize
from nightwatch.sources.tables import read_if_written

DATE_COLUMN = "event_date"


# -- files ------------------------------------------------------------------------------


def with_event_date(threats: DataFrame) -> DataFrame:
    return threats.withColumn(DATE_COLUMN, utc_date(F.col("timestamp")))


def _write_dates(dated: DataFrame, path: str, fmt: str = "parquet") -> None:
    (
        dated.hint("rebalance", DATE_COLUMN)  # a few full files for each date, not one from every task
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_COLUMN)
        .format(fmt)
        .save(path)
    )


def write_threat_files(threats: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``threats`` under ``path`` partitioned by event date, replacing only the dates present."""
    _write_dates(with_event_date(threats), path, fmt)


def _dates(rows: DataFrame) -> set[dt.date]:
    # As many rows as the store has days.
    return {row[0] for row in rows.select(DATE_COLUMN).distinct().collect()}


def replace_dates(dated: DataFrame, path: str, dates: set[dt.date]) -> None:
    """Make ``dated`` (with event_date) all that the table under ``path`` holds of ``dates``.

    Dates without any row left become empty; all others stay as they are.  A
    repeated call after a failure ends in the same table.
    """
    spark, dated = dated.sparkSession, materialize(dated)  # it may have been read from the same table
    emptied = dates - _dates(dated)
    if emptied:
        stored, date = read_if_written(spark, path), F.col(DATE_COLUMN)
        emptied = set() if stored is None else _dates(stored.where(date.isin(*emptied) | date.isNull())) & emptied
    _write_dates(dated, path)
    nothing = dated.drop(DATE_COLUMN).limit(0)
    for date in sorted(emptied):
        nothing.write.mode("overwrite").parquet(f"{path}/{DATE_COLUMN}={date.isoformat()}")


def upsert_threat_files(rows: DataFrame, path: str, keys: list[str], ts: str = "timestamp") -> DataFrame:
    """Insert or replace ``rows`` by ``keys`` in the date-partitioned table under ``path``; returns the whole table.

    All other rows stay, and only dates that gain or lose a row are written.
    """
    fresh = materialize(rows.withColumn(DATE_COLUMN, utc_date(F.col(ts))))
    stored, dates = read_if_written(fresh.sparkSession, path), _dates(fresh)
    if stored is not None:
        ids = fresh.select(*keys)
        dates |= _dates(stored.join(ids, keys, "left_semi"))
        kept = stored.where(F.col(DATE_COLUMN).isin(*dates)).join(ids, keys, "left_anti")
        fresh = kept.select(*fresh.columns).unionByName(fresh)
    replace_dates(fresh, path, dates)
    return fresh.sparkSession.read.schema(fresh.schema).parquet(path)


def store_threats(threats: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``threats`` under ``path`` as ``write_threat_files`` does, and return the stored rows (none is fine)."""
    write_threat_files(threats, path, fmt)
    stored = threats.sparkSession.read.schema(with_event_date(threats).schema).format(fmt).load(path)
    return stored.select(*threats.columns, DATE_COLUMN)


def stream_threat_files(threats: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                        trigger: dict | None = None):
    """Append a threat stream to ``path`` partitioned by event date; returns the running query."""
    writer = (
        with_event_date(threats)
        .writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(DATE_COLUMN)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_threat_files(spark: SparkSession, path: str, fmt: str = "parquet", days: tuple | None = None) -> DataFrame:
    """Stored threats; ``days=(first, last)`` prunes partitions to that date range."""
    df = spark.read.format(fmt).load(path)
    if days is not None:
        df = df.where(F.col(DATE_COLUMN).between(F.lit(days[0]).cast("date"), F.lit(days[1]).cast("date")))
    return df


# -- relational store ----------------------------------------------------------------------------


def _sql_type(dtype: T.DataType, url: str, long_text: bool) -> str:
    derby = url.startswith("jdbc:derby:")
    if isinstance(dtype, T.StringType):
        if long_text:
            return "CLOB" if derby else "TEXT"
        return "VARCHAR(1024)"
    mapping = {
        T.IntegerType: "INTEGER",
        T.LongType: "BIGINT",
        T.BooleanType: "BOOLEAN",
        T.TimestampType: "TIMESTAMP",
        T.DateType: "DATE",
        T.DoubleType: "DOUBLE PRECISION" if not derby else "DOUBLE",
    }
    for cls, name in mapping.items():
        if isinstance(dtype, cls):
            return name
    raise TypeError(f"no column type for {dtype}")


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _column_types(schema: T.StructType, url: str, long_text: set[str]) -> str:
    return ", ".join(f"{_quote(f.name)} {_sql_type(f.dataType, url, f.name in long_text)}" for f in schema.fields)


def _connect(spark: SparkSession, url: str, properties: dict):
    jvm = spark.sparkContext._jvm
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _execute(spark: SparkSession, url: str, statements: list[str], properties: dict) -> None:
    """Run control statements on the store from the Spark driver, in one transaction."""
    conn = _connect(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _table_exists(spark: SparkSession, url: str, table: str, properties: dict) -> bool:
    conn = _connect(spark, url, properties)
    try:
        meta = conn.getMetaData()
        for candidate in (table, table.upper(), table.lower()):
            rs = meta.getTables(None, None, candidate, None)
            if rs.next():
                return True
        return False
    finally:
        conn.close()


def upsert_jdbc(df: DataFrame, url: str, table: str, keys: list[str], properties: dict | None = None) -> None:
    """Insert or replace ``df``'s rows in ``table`` by ``keys``; creates the table when missing.

    Text of any length is stored whole, except in key columns, which hold 1,024 characters.
    """
    props = dict(properties or {})
    spark = df.sparkSession
    long_cols = set(df.columns) - set(keys)
    if not _table_exists(spark, url, table, props):
        key_list = ", ".join(_quote(k) for k in keys)
        _execute(
            spark, url,
            [f"CREATE TABLE {table} ({_column_types(df.schema, url, long_cols)}, PRIMARY KEY ({key_list}))"],
            props,
        )
    stage = f"{table}_stage_{uuid.uuid4().hex[:10]}"
    unique = df.dropDuplicates(keys)
    unique.write.jdbc(url, stage, mode="overwrite", properties=props)
    match = " AND ".join(f"t.{_quote(k)} = s.{_quote(k)}" for k in keys)
    cols = ", ".join(_quote(c) for c in df.columns)
    # The staging table has the writer's default types; cast to the target's.
    casts = ", ".join(
        f"CAST({_quote(f.name)} AS {_sql_type(f.dataType, url, f.name in long_cols)})" for f in df.schema.fields
    )
    _execute(
        spark, url,
        [
            f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {stage} s WHERE {match})",
            f"INSERT INTO {table} ({cols}) SELECT {casts} FROM {stage}",
            f"DROP TABLE {stage}",
        ],
        props,
    )


def _ts_literal(value: dt.datetime) -> str:
    return "{ts '" + value.strftime("%Y-%m-%d %H:%M:%S.%f") + "'}"


def read_jdbc_time_range(spark: SparkSession, url: str, table: str, column: str, start=None, end=None,
                         slices: int = 8, properties: dict | None = None) -> DataFrame:
    """Rows with ``start <= column < end`` read in ``slices`` parallel time slices.

    Each slice is its own ``WHERE`` clause, so the store applies the range and
    every task reads a disjoint part.  ``start`` and ``end`` are UTC instants;
    missing bounds mean the whole table, in which case the first and last
    slices are open-ended, so no row is missed whatever zone the store uses.
    """
    props = dict(properties or {})
    col = _quote(column)
    whole = start is None and end is None
    if start is None or end is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}) b", properties=props
        ).first()
        if bounds is None or bounds[0] is None:
            return spark.read.jdbc(url, table, properties=props).limit(0)
        lo, hi = bounds[0], bounds[1] + dt.timedelta(microseconds=1)
    if start is not None:
        lo = _store_wall_time(spark, start)
    if end is not None:
        hi = _store_wall_time(spark, end)
    step = (hi - lo) / slices
    edges = [lo + step * i for i in range(slices)] + [hi]
    predicates = []
    for i in range(slices):
        lower = None if (i == 0 and (whole or start is None)) else f"{col} >= {_ts_literal(edges[i])}"
        upper = None if (i == slices - 1 and (whole or end is None)) else f"{col} < {_ts_literal(edges[i + 1])}"
        predicates.append(" AND ".join(p for p in (lower, upper) if p) or "1 = 1")
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)


def _store_wall_time(spark: SparkSession, value) -> dt.datetime:
    """A UTC instant as wall-clock time in the JVM's default zone, which JDBC uses for timestamp literals."""
    from zoneinfo import ZoneInfo

    zone = ZoneInfo(spark.sparkContext._jvm.java.util.TimeZone.getDefault().getID())
    return _as_datetime(value).replace(tzinfo=dt.timezone.utc).astimezone(zone).replace(tzinfo=None)


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(value).replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
