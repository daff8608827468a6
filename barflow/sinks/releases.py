"""Several tables that are replaced together.

A release is a folder with all tables of one run. It counts once a last small
record names it, so readers see the tables of one whole run: a failed or
running rebuild shows nothing, and never a mix. Earlier releases stay until
their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.sinks.tables import write_full

_RECORD = "release bigint, folder string"


def _releases(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/releases"
    spark.createDataFrame([], _RECORD).write.mode("ignore").parquet(path)
    return spark.read.schema(_RECORD).parquet(path)


def publish_release(spark: SparkSession, root: str, tables: dict[str, tuple]) -> None:
    """Write all tables, then make them the current ones.

    ``tables`` maps a name to its rows, the column that partitions them (or
    none) and the columns that sort them.
    """
    folder = uuid.uuid4().hex
    for name, (rows, partition, order) in tables.items():
        write_full(rows, f"{root}/{folder}/{name}", partition, order, by_range=True)
    last = _releases(spark, root).agg(F.max("release")).first()[0] or 0
    (spark.createDataFrame([(last + 1, folder)], _RECORD).coalesce(1)
     .write.mode("append").parquet(f"{root}/releases"))


def read_release(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """A table of the newest whole release."""
    newest = _releases(spark, root).agg(F.max_by("folder", F.struct("release", "folder"))).first()[0]
    if newest is None:
        raise ValueError(f"no release in {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{root}/{newest}/{name}")
