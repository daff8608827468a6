"""Session settings and shared storage locations.

All day arithmetic in barflow is UTC, so every entry point pins the session
time zone. Storage roots come from the session configuration, so that on a
cluster they name shared storage:

* ``spark.checkpoint.dir`` -- lineage cuts and streaming checkpoints.
* ``spark.barflow.warehouse.dir`` -- tables the jobs write; falls back to
  ``spark.sql.warehouse.dir``, or on a cluster that names neither, to
  ``spark.checkpoint.dir``.

Folders that a job makes for its own use are removed when the session's
process ends: results are lazy, so they may still be read until then. A
function marked ``stored_result`` frees its own as soon as it returns.
"""

from __future__ import annotations

import os
import re
import threading
import uuid
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import SparkSession

WAREHOUSE_KEY = "spark.barflow.warehouse.dir"
BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "barflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings barflow relies on."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: trade days and bar days are UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts, read from ``spark.checkpoint.dir``.

    Only when the session names none is a folder chosen, under the
    warehouse root (shared storage wherever the warehouse is).
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = f"{warehouse_dir(spark).rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", d)
    return d


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder under which jobs store the tables they write.

    Spark's own default lies in the working directory of one machine. That
    serves a session in one process. Executors elsewhere need not see it, so
    there the tables go to the shared checkpoint folder, unless a warehouse
    is named.
    """
    d = spark.conf.get(WAREHOUSE_KEY, None)
    if d:
        return d
    d = spark.conf.get("spark.sql.warehouse.dir")
    own = os.path.abspath("spark-warehouse")
    if re.sub("^file:/*", "/", d).rstrip("/") != own or re.match(r"local(\[|$)", spark.sparkContext.master):
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise ValueError(f"set {WAREHOUSE_KEY} or spark.checkpoint.dir to a folder that all executors share")
    return d


def _folder(spark: SparkSession, path: str):
    """A path with the file system that holds it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_run_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Path of a new table in a fresh folder for one run of a job.

    Runs never share a folder, so a rerun or a concurrent run cannot
    overwrite another's tables. It is removed when the session's process
    ends.
    """
    path = f"{(root or warehouse_dir(spark)).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    folder, files = _folder(spark, path)
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return f"{path}/table"


_running = threading.local()


@contextmanager
def small_arrow_batches(spark: SparkSession):
    """Rows go to Python a few megabytes at a time, unless the session names a size.

    Spark's own limit is a number of rows. With long texts such a batch takes
    tens of megabytes, several times over in the executor and in its workers.
    """
    if spark.conf.get(BATCH_KEY, None):
        yield
        return
    spark.conf.set(BATCH_KEY, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_KEY)


def cut_lineage(df):
    """Write ``df`` once under the checkpoint folder and continue from the files.

    The plan runs once. Unlike a cache, the copy survives the loss of any
    executor, takes no memory, and lets later reads pick columns.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "rows", checkpoint_dir(spark))
    for made in getattr(_running, "tables", [])[-1:]:
        made.append((spark, path.removesuffix("/table")))
    with small_arrow_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_result(make):
    """Mark a function that returns a DataFrame and cuts lineage on the way.

    Its result is written when it returns, and the tables that it cut before
    are removed then, so that a chain of such functions holds no more on disk
    than its results.
    """
    @wraps(make)
    def run(*args, **kwargs):
        if not hasattr(_running, "tables"):
            _running.tables = []
        made = []
        _running.tables.append(made)
        try:
            try:
                result = make(*args, **kwargs)
            finally:
                _running.tables.pop()
            return cut_lineage(result)
        finally:
            for spark, path in made:
                folder, files = _folder(spark, path)
                files.delete(folder, True)
    return run
