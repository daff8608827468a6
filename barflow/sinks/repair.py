"""Repairs of stored tables after missed, late or repeated loads.

Each repair compares whole days first and writes only those that change, so a
second run finds nothing to do. The driver holds one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.time import utc_day
from barflow.schemas import CANDLE_COLUMNS, CANDLE_SCHEMA, HISTORY_COLUMNS
from barflow.session import cut_lineage
from barflow.sinks.stores import read_store, store_schema
from barflow.sinks.tables import BAR_DAY, append, replace_days

REFUSED_SCHEMA = "bar_day date, missing_bars bigint"


def day_digests(rows: DataFrame, day: str, columns) -> DataFrame:
    """Number of rows and a sum of row hashes per day: equal for equal rows in any order."""
    flags = [F.col(c).isNull() for c in columns]  # a hash passes over nulls
    return rows.groupBy(day).agg(F.count("*").alias("n"), F.sum(
        F.xxhash64(*columns, *flags).cast("decimal(20,0)")).alias("digest"))


def changed_days(old: DataFrame, new: DataFrame, day: str, columns) -> list[dt.date]:
    """Days on which the two tables do not hold the same rows."""
    a, b = (day_digests(rows, day, columns).select(F.col(day).alias(f"{s}_day"), F.struct("n", "digest").alias(s))
            for s, rows in (("old", old), ("new", new)))
    differ = a.join(b, F.col("old_day") == F.col("new_day"), "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return [r[0] for r in differ.select(F.coalesce("old_day", "new_day")).collect()]


def _slices(hot: DataFrame, categories) -> DataFrame:
    return (hot.where(F.col("category").isin(list(categories))).select(*HISTORY_COLUMNS)
            .withColumn(BAR_DAY, utc_day("timestamp")))


def _not_among(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Rows whose seq does not occur on the same day of ``others``."""
    seqs = others.select(F.col(BAR_DAY).alias("_day"), F.col("seq").alias("_seq")).distinct()
    return rows.join(seqs, (F.col(BAR_DAY) == F.col("_day")) & F.col("seq").eqNullSafe(F.col("_seq")), "left_anti")


def catch_up_days(spark: SparkSession, hot: DataFrame, history_path: str, categories) -> DataFrame:
    """Archive every day that the hot table still holds completely.

    A stored day is replaced only if each of its seq values is among the hot
    day's; otherwise retention has trimmed the hot day, and the stored one
    stays. All days are written at once. Returns the refused days with
    the number of their bars that the hot table lacks.
    """
    slices = _slices(hot, categories)
    days = [r[0] for r in slices.select(BAR_DAY).distinct().collect()]
    stored = spark.read.schema(store_schema("session_history")).parquet(history_path).where(F.col(BAR_DAY).isin(days))
    refused = cut_lineage(_not_among(stored, slices).groupBy(BAR_DAY).agg(F.count("*").alias("missing_bars")))
    trimmed = {r[0] for r in refused.select(BAR_DAY).collect()}
    due = [d for d in changed_days(stored, slices, BAR_DAY, HISTORY_COLUMNS) if d not in trimmed]
    if due:
        replace_days(spark, slices.where(F.col(BAR_DAY).isin(due)), history_path, BAR_DAY,
                     cluster_by=["symbol", "timestamp"], by_range=True)
    return refused


def add_late_bars(spark: SparkSession, hot: DataFrame, history_path: str, categories) -> list[dt.date]:
    """Add hot bars that a stored day lacks, each once. Returns the days that took some.

    A day without any stored row was missed, not late, and takes nothing.
    """
    stored = spark.read.schema(store_schema("session_history")).parquet(history_path)
    known = stored.select(BAR_DAY).distinct()
    late = _not_among(_slices(hot, categories).join(known, BAR_DAY, "left_semi"), stored)
    late = cut_lineage(late.select(*HISTORY_COLUMNS, BAR_DAY).dropDuplicates())
    days = [r[0] for r in late.select(BAR_DAY).distinct().collect()]
    if days:
        append(late, history_path, BAR_DAY, cluster_by=["symbol", "timestamp"])
    return days


def repair_candles(spark: SparkSession, fresh: DataFrame, candle_path: str, quarantine_path: str) -> None:
    """Leave one candle per symbol and day: the fresh one, or the only one stored.

    Stored candles of a symbol-day that history no longer covers and that
    disagree go to quarantine, all of them. They are written there before they
    leave the table, and at most once, so a run that stops in between loses
    and repeats nothing.
    """
    keys = ["symbol", "trade_date"]
    stored = read_store(spark, candle_path, CANDLE_COLUMNS, CANDLE_SCHEMA)
    fresh = cut_lineage(fresh.select(*CANDLE_COLUMNS))
    alone = cut_lineage(stored.join(fresh.select(*keys), keys, "left_anti").dropDuplicates())
    torn = alone.groupBy(*keys).count().where("count > 1").select(*keys)
    spark.createDataFrame([], CANDLE_SCHEMA).write.mode("ignore").parquet(quarantine_path)
    held = spark.read.schema(CANDLE_SCHEMA).parquet(quarantine_path)
    found = cut_lineage(alone.join(torn, keys, "left_semi").select(*CANDLE_COLUMNS).subtract(held))
    if not found.isEmpty():
        append(found, quarantine_path)

    repaired = cut_lineage(fresh.unionByName(alone.join(torn, keys, "left_anti")))
    days = changed_days(stored, repaired, "trade_date", CANDLE_COLUMNS)
    if days:
        replace_days(spark, repaired.where(F.col("trade_date").isin(days)), candle_path, "trade_date",
                     empty_days=days, cluster_by=["symbol"])
