"""Scans of the stored tables.

A table named ``name`` lives at ``{root}/{name}.parquet`` (a file or a
folder of part files). Reads pass the declared schema, so no footer
sampling or inference runs, and Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one stored table."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_path(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(path)


def stream_glob(path: str) -> str:
    """Path pattern for a file stream over ``path``.

    A file stream source lists a folder; a table stored as one file is
    matched through a one-file glob so that its parent serves as the base.
    """
    if path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a stored table, one micro-batch per new file."""
    reader = spark.readStream.format("parquet").schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_glob(table_path(root, name)))

