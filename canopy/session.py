"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach.  The
cluster names it in ``spark.checkpoint.dir``; when that is unset, a local run uses the
session's warehouse folder and a cluster run stops.  Each job run takes a fresh, uniquely
named sub-folder so that runs never overwrite each other.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "canopy", extra: dict | None = None) -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir`` or the context's checkpoint folder.

    Only a local session may do without: it uses its warehouse folder.
    """
    root = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = _conf(spark, "spark.sql.warehouse.dir") or os.path.abspath("spark-warehouse")
        root = root.rstrip("/") + "/canopy-work"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    Cuts the lineage of an intermediate result that later steps read several times,
    and survives the loss of executors (unlike a cached or local checkpoint).
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Let Spark list and read folders of very many small files in few tasks, as long as the block lasts.

    By default a task reads 32 small files, and a listing has up to 10,000 tasks.  Each of them costs more
    time than its files and reports to the driver.
    """
    values = {
        "spark.sql.files.openCostInBytes": str(64 << 10),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
        "spark.sql.sources.ignoreDataLocality": "true",
    }
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``canopy`` importable in local-mode Python workers.

    Cluster deployments ship the package with ``--py-files`` (or an installed wheel);
    in local mode the package is zipped once per process and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED or not sc.master.startswith("local"):
        return
    import tempfile
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="canopy-pkg-"), "canopy.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("canopy", os.path.relpath(full, package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
