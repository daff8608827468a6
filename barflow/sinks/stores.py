"""Day-partitioned stores of bars and marts, and the jobs that keep them.

The hot table and the two history tables are stored partitioned by
``bar_day`` (UTC date of the bar time); the candle table by ``trade_date``;
the movers tables by ``trade_day``. Jobs touch only the partitions of the
days they own, so their cost follows the day, not the table.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.time import as_date, on_day, ts_literal, utc_day
from barflow.schemas import HISTORY_COLUMNS, HOT_COLUMNS, TABLE_SCHEMAS
from barflow.session import cut_lineage, new_run_dir
from barflow.sinks.tables import (BAR_DAY, append, overwrite_days, replace_days,
                                  write_full)


def stage_table(spark: SparkSession, df: DataFrame, name: str,
                partition_col: str = BAR_DAY, ts: str | None = "timestamp",
                cluster_by=None) -> str:
    """Store ``df`` as a new day-partitioned table; return its path.

    Used to bring a table held as one flat file into the partitioned layout
    the jobs maintain. Rows are range-partitioned on the day (and cluster
    columns), so one large day is written by many tasks.
    """
    path = new_run_dir(spark, name)
    if ts is not None:
        df = df.withColumn(partition_col, utc_day(ts))
    write_full(df, path, partition_col, cluster_by, by_range=True)
    return path


def read_store(spark: SparkSession, path: str, columns, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).select(*columns)


# Partition columns of a day-partitioned bar store, and of the hot table as
# the streaming ingest writes it (each micro-batch under its day, so that a
# re-run batch replaces exactly its own output).
DAY_PARTITIONS = (BAR_DAY,)
INGEST_PARTITIONS = (BAR_DAY, "batch_id")


def store_schema(name: str):
    from pyspark.sql import types as T
    base = TABLE_SCHEMAS[name]
    return T.StructType(list(base.fields) + [T.StructField(BAR_DAY, T.DateType())])


def store_days(spark: SparkSession, path: str, partition_col: str) -> list[dt.date]:
    """Distinct partition values of a store (one value per day).

    Read with the partition column as the only schema, so no data column is
    read and an empty store gives no days.
    """
    return sorted(r[0] for r in spark.read.schema(f"`{partition_col}` date").parquet(path)
                  .select(partition_col).distinct().collect())


def export_day(spark: SparkSession, hot: DataFrame, history_path: str, day,
               categories, keep_fuller: bool = False, add: bool = False) -> bool:
    """Replace one UTC day of a history store with the hot table's slice.

    The slice is every hot row of ``day`` in ``categories``, copied as is.
    An empty slice writes nothing and leaves the day as it was. Rerunning
    replaces the day with the same rows again.

    With ``keep_fuller``, a stored day that holds a bar the slice lacks, as
    after retention has trimmed the hot table, stays as it was. With ``add``,
    the slice is appended and nothing is replaced, so a rerun stores it
    again. Returns whether rows were written.
    """
    d = as_date(day)
    sl = (hot.where(on_day("timestamp", d) & F.col("category").isin(list(categories)))
          .select(*HISTORY_COLUMNS).withColumn(BAR_DAY, F.lit(d)))
    if sl.isEmpty():
        return False
    if add:
        append(sl, history_path, BAR_DAY, cluster_by=["symbol", "timestamp"])
        return True
    if keep_fuller:
        stored = (spark.read.schema(store_schema("session_history")).parquet(history_path)
                  .where(F.col(BAR_DAY) == F.lit(d)))
        if not stored.join(sl, ["seq", "symbol", "timestamp"], "left_anti").isEmpty():
            return False
    replace_days(spark, sl, history_path, BAR_DAY, cluster_by=["symbol", "timestamp"],
                 by_range=True)
    return True


def expire_hot_rows(spark: SparkSession, hot_path: str, now,
                    partition_cols=DAY_PARTITIONS) -> None:
    """Retention: drop hot rows whose time + 1 day is not after ``now``.

    Only days that hold expired rows are touched: each is overwritten with
    its surviving rows (none for a wholly expired day) in one statement;
    younger days are not read. ``partition_cols`` is the table's layout,
    day first (``INGEST_PARTITIONS`` for the streaming ingest's output).
    """
    now_dt = now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(str(now))
    if now_dt.tzinfo is not None:
        now_dt = now_dt.astimezone(dt.timezone.utc).replace(tzinfo=None)
    cutoff = now_dt - dt.timedelta(days=1)
    touched = [d for d in store_days(spark, hot_path, BAR_DAY)
               if dt.datetime(d.year, d.month, d.day) <= cutoff]
    # A day ending at or before the cutoff has no surviving row; only the
    # day holding the cutoff is read and filtered.
    whole = [d for d in touched if dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1) <= cutoff]
    boundary = [d for d in touched if d not in whole]
    schema = store_schema("landed_bars")
    cols = list(partition_cols)
    if boundary:
        hot = spark.read.schema(schema).parquet(hot_path)
        keep = (hot.where(F.col(BAR_DAY).isin(boundary))
                .where((F.col("timestamp") + F.expr("INTERVAL 1 DAY")) > ts_literal(now_dt)))
        overwrite_days(spark, cut_lineage(keep), hot_path, schema, cols, boundary)
    overwrite_days(spark, None, hot_path, schema, cols, whole)


def compact_days(spark: SparkSession, hot_path: str, before,
                 partition_cols=DAY_PARTITIONS) -> None:
    """Rewrite the days before ``before`` sorted by symbol, then time.

    Rows are range-partitioned on (partitions, symbol, timestamp), so every
    file covers a disjoint key range and row-group statistics skip well.
    Each rewritten partition holds the same rows as before, so a dynamic
    overwrite replaces exactly them. No row is added or removed. Days whose
    files are still those of an earlier compaction are left alone.
    """
    b = as_date(before)
    hot = spark.read.schema(store_schema("landed_bars")).parquet(hot_path)
    record = f"{hot_path}/_compacted"  # Spark's table scans skip names with an underscore
    spark.createDataFrame([], "file string").write.mode("ignore").parquet(record)
    done = {r[0] for r in spark.read.schema("file string").parquet(record).collect()}
    days = sorted({d for d, f in _day_files(hot) if d < b and f not in done})
    if not days:
        return
    closed = cut_lineage(hot.where(F.col(BAR_DAY).isin(days)))
    cols = list(partition_cols)
    sorted_rows = (closed.repartitionByRange(*cols, "symbol", "timestamp")
                   .sortWithinPartitions(*cols, "symbol", "timestamp"))
    (sorted_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(hot_path))
    hot = spark.read.schema(store_schema("landed_bars")).parquet(hot_path)
    files = [(f,) for d, f in _day_files(hot) if d in days]
    spark.createDataFrame(files, "file string").coalesce(1).write.mode("append").parquet(record)


def _day_files(bars: DataFrame) -> list[tuple[dt.date, str]]:
    """Day and name of every file of a day-partitioned table, without reading them."""
    found = (re.search(rf"/{BAR_DAY}=(\d{{4}}-\d\d-\d\d)/(.+)$", f) for f in bars.inputFiles())
    return [(as_date(m[1]), m[2]) for m in found if m]


def conform_hot_records(records: DataFrame) -> DataFrame:
    """Put records into the hot table's fixed column order.

    An absent category is stored as empty text; absent seq, batch_id and
    landed_at as NULL. Any other absent field fails the whole batch.
    """
    cols = set(records.columns)
    required = ["timestamp", "symbol", "open", "high", "low", "close", "volume"]
    missing = [c for c in required if c not in cols]
    if missing:
        raise ValueError(f"records lack required fields: {missing}")
    schema = TABLE_SCHEMAS["landed_bars"]
    out = []
    for f in schema.fields:
        if f.name in cols:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "category":
            out.append(F.lit("").alias("category"))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return records.select(*out)


def append_hot_records(records: DataFrame, hot_path: str) -> None:
    conformed = conform_hot_records(records).withColumn(BAR_DAY, utc_day("timestamp"))
    append(conformed, hot_path, BAR_DAY, ["symbol", "timestamp"])


def read_history_days(spark: SparkSession, path: str, since=None, day=None,
                      name: str = "session_history") -> DataFrame:
    """History rows of one day or of the days from ``since`` on (partition pruned)."""
    h = spark.read.schema(store_schema(name)).parquet(path)
    if day is not None:
        h = h.where(F.col(BAR_DAY) == F.lit(as_date(day)))
    if since is not None:
        h = h.where(F.col(BAR_DAY) >= F.lit(as_date(since)))
    return h.select(*HISTORY_COLUMNS)


def read_hot(spark: SparkSession, hot_path: str) -> DataFrame:
    return read_store(spark, hot_path, HOT_COLUMNS, store_schema("landed_bars"))


def read_history(spark: SparkSession, path: str, name: str = "session_history") -> DataFrame:
    return read_store(spark, path, HISTORY_COLUMNS, store_schema(name))


def dedupe_days(spark: SparkSession, history_path: str, name: str = "session_history") -> None:
    """Keep one copy of rows repeated in every column, day by day.

    Rows differing only in seq (a bar sent twice) both stay. Only days that
    hold a repeated row are rewritten, so a second run writes nothing.
    """
    h = spark.read.schema(store_schema(name)).parquet(history_path)
    repeated = h.groupBy(*h.columns).count().where("count > 1").select(BAR_DAY).distinct()
    days = [r[0] for r in repeated.collect()]
    if not days:
        return
    distinct = cut_lineage(h.where(F.col(BAR_DAY).isin(days)).dropDuplicates())
    replace_days(spark, distinct, history_path, BAR_DAY,
                 cluster_by=["symbol", "timestamp"], by_range=True)
