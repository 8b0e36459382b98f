"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "nightwatch") -> SparkSession:
    """A UTC ``local[cores]`` session with adaptive execution and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a fresh
    folder is created and recorded in the setting; a cluster session without
    the setting is an error, as executors could not see a local folder.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="nightwatch-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output or checkpoint."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED_KEY = "nightwatch.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Operators that run Python on executors (``applyInPandas``, Pandas UDFs,
    stateful stream functions) call this first.  The package is zipped on the
    driver and added with ``addPyFile``, which serves the archive to every
    executor; no executor reads the driver's disk.  Deployments that install
    the package on executors can set ``nightwatch.package.shipped=true``.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="nightwatch-package-"), "nightwatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used where several passes read the same intermediate result (model fits,
    percentiles); the lineage is cut, so a lost executor re-reads the
    checkpoint instead of recomputing from the raw input.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
