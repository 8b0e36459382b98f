import os
import random
import subprocess
import sys

import pandas as pd
import pytest
from nightwatch.streaming import jobs as stream_jobs
from tests.helpers import payload, record, records


def _write(spark, folder, name, rows):
    records(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def _batches():
    rng = random.Random(7)
    # Made-up traffic: a brute-force burst, a quiet internal source, a replay and a very late record.
    burst = [record(i, payload(i), broker_seconds=i) for i in range(60)]
    quiet = [record(100 + k, payload(s, source="10.0.0.5", action="ALLOW", destination_port=443), broker_seconds=s)
             for k, s in enumerate([10, 20, 15, 40])]
    first = burst[:30] + quiet[:2]
    second = burst[30:] + quiet[2:] + [burst[5]]
    rng.shuffle(second)
    late = [record(500, payload(-1000, source="192.0.2.1"), broker_seconds=61)]
    end = [record(900, payload(100000, source="stream-end-marker"), broker_seconds=100000, partition=9)]
    return first, second, late + end


def test_log_files_read_each_file_once(spark, scratch):
    folder = scratch + "/files"
    spark.createDataFrame([("{\"a\":1}",), ("",), ("x\ty",)], "v string").coalesce(1).write.text(folder + "/p1")
    lines = stream_jobs.read_log_files(spark, folder + "/*", streaming=True)
    sink, cp = scratch + "/lines", scratch + "/cp"
    for round_ in range(2):
        lines.writeStream.format("parquet").option("path", sink).option("checkpointLocation", cp).trigger(
            availableNow=True).start().awaitTermination()
        if round_ == 0:
            spark.createDataFrame([("second",)], "v string").coalesce(1).write.text(folder + "/p2")
    got = sorted(r.log_data for r in spark.read.parquet(sink).collect())
    assert got == ["", "second", "x\ty", "{\"a\":1}"]


class _NewState:
    exists = hasTimedOut = False

    def getCurrentWatermarkMs(self):
        return 10_000_000

    def remove(self):
        self.removed = True
