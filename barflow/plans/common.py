"""Helpers shared by the plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.session import new_run_dir, use_utc
from barflow.sinks.tables import write_full
from barflow.sources.tables import read_table


def begin(spark: SparkSession) -> None:
    use_utc(spark)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def history(spark: SparkSession, root: str) -> DataFrame:
    """Both history tables as one relation (session, then crypto)."""
    return table(spark, root, "session_history").unionByName(
        table(spark, root, "crypto_history"))


def store(spark: SparkSession, df: DataFrame, name: str,
          partition_col: str | None = None, cluster_by=None,
          schema=None, by_range: bool = False) -> DataFrame:
    """Write ``df`` as a new table and return the table read back."""
    path = new_run_dir(spark, name)
    write_full(df, path, partition_col, cluster_by, by_range=by_range)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).select(*df.columns)


def latest_day(df: DataFrame, ts: str = "timestamp") -> dt.date | None:
    """Latest UTC date in ``df``; one aggregate value reaches the driver."""
    top = latest_instant(df, ts)
    return top.date() if top else None


def run_day(df: DataFrame, ts: str = "timestamp") -> dt.date:
    """Default run date: the latest day in ``df``, or today (UTC) if it is empty."""
    return latest_day(df, ts) or dt.datetime.now(dt.timezone.utc).date()


def run_instant(df: DataFrame, ts: str = "timestamp") -> dt.datetime:
    """Default 'now': the newest instant in ``df``, or the current UTC time."""
    return latest_instant(df, ts) or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def latest_instant(df: DataFrame, ts: str = "timestamp") -> dt.datetime | None:
    """Newest instant of ``ts`` as a naive UTC datetime.

    Read as epoch microseconds, so the driver's local zone plays no part.
    """
    micros = df.agg(F.unix_micros(F.max(ts))).first()[0]
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
