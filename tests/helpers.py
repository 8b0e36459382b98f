"""Builders for small, made-up log rows used across tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from nightwatch.schemas import BROKER_RECORD_SCHEMA

BASE = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)

LOG_DDL = (
    "partition int, offset bigint, timestamp timestamp, source_ip string, destination_ip string, "
    "source_port int, destination_port int, protocol string, action string, bytes bigint, log_level string, "
    "message string, kafka_timestamp timestamp, hour_of_day int, day_of_week int, is_internal_ip boolean"
)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def log_row(offset: int, seconds: float, source: str = "203.0.113.9", dest: str | None = "10.0.0.1",
            port: int | None = 22, action: str | None = "DENY", partition: int = 0, hour: int | None = None,
            internal: bool = False) -> tuple:
    ts = at(seconds)
    return (
        partition, offset, ts, source, dest, 40000, port, "TCP", action, 100, "WARN", "made-up test event",
        ts, ts.hour if hour is None else hour, 2, internal,
    )


def logs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LOG_DDL)


def record(offset: int, payload, broker_seconds: float = 0.0, partition: int = 0, key: bytes | None = b"k") -> tuple:
    if payload is None:
        value = None
    elif isinstance(payload, bytes):
        value = payload
    elif isinstance(payload, str):
        value = payload.encode()
    else:
        value = json.dumps(payload).encode()
    return (key, value, "security-logs", partition, offset, at(broker_seconds), 0)


def records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BROKER_RECORD_SCHEMA)


def payload(seconds: float, source: str = "203.0.113.9", **fields) -> dict:
    body = {
        "timestamp": at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "source_ip": source,
        "destination_ip": "10.0.0.1",
        "source_port": 40000,
        "destination_port": 22,
        "protocol": "TCP",
        "action": "DENY",
        "bytes": 100,
        "log_level": "WARN",
        "message": "made-up test event",
    }
    body.update(fields)
    return body
