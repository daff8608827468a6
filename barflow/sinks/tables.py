"""Day-partitioned Parquet tables and their write modes.

A stored table is a folder of Parquet files partitioned by one date column
(``bar_day`` for bar tables, ``trade_day``/``trade_date`` for marts). The
partition column is derived from the data, so a day can be replaced on its
own:

* ``replace_days`` -- dynamic partition overwrite of the days present in
  the new rows; days named in ``empty_days`` that have no new rows are
  overwritten with nothing through a static partition insert, so they end
  up empty. Other days are never touched, and a rerun writes the same
  files again (idempotent).
* ``append`` -- plain append, no key.
* ``write_full`` -- rewrite the whole table.

Writes cluster rows inside each file (``sortWithinPartitions``) so that
Parquet row-group statistics let later scans skip data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.time import utc_day

BAR_DAY = "bar_day"


def with_bar_day(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumn(BAR_DAY, utc_day(ts))


def _ordered(df: DataFrame, partition_col: str, cluster_by) -> DataFrame:
    cols = [partition_col] + list(cluster_by or [])
    return df.sortWithinPartitions(*cols)


def write_full(df: DataFrame, path: str, partition_col: str | None = None,
               cluster_by=None, by_range: bool = False) -> None:
    """Write ``df`` as the whole table at ``path``.

    With ``by_range`` the rows are range-partitioned on the partition and
    cluster columns first, so each file covers a narrow key range and a
    large day is split across many tasks rather than one.
    """
    if partition_col and by_range:
        df = df.repartitionByRange(partition_col, *(cluster_by or []))
    elif partition_col:
        df = df.repartition(partition_col)
    w = _ordered(df, partition_col, cluster_by) if partition_col else df
    writer = w.write.mode("overwrite")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def append(df: DataFrame, path: str, partition_col: str | None = None, cluster_by=()) -> None:
    """Append rows. They are grouped by partition first, so each gets few files."""
    if partition_col:
        df = df.repartitionByRange(partition_col, *cluster_by)
    writer = df.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


def replace_days(spark: SparkSession, df: DataFrame, path: str,
                 partition_col: str, empty_days=(), cluster_by=None,
                 by_range: bool = False) -> None:
    """Replace the partitions of the days in ``df``; empty ``empty_days``.

    Days not named anywhere stay exactly as they were. ``by_range`` is for
    bar days, which can be large: range partitioning on (day, cluster
    columns) splits one day over many tasks while keeping each file's key
    range narrow. Mart days are small and are written one file per day.
    """
    parts = (df.repartitionByRange(partition_col, *(cluster_by or [])) if by_range
             else df.repartition(partition_col))
    w = _ordered(parts, partition_col, cluster_by)
    (w.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    days = sorted({_as_date(d) for d in empty_days})
    if not days:
        return
    present = {r[0] for r in df.select(partition_col).distinct()
               .where(F.col(partition_col).isin(days)).collect()}
    missing = [d for d in days if d not in present]
    if missing:
        clear_days(spark, path, partition_col, df.schema, missing)


def clear_days(spark: SparkSession, path: str, partition_col: str, schema,
               days) -> None:
    """Overwrite the given day partitions with no rows."""
    overwrite_days(spark, None, path, schema, [partition_col], days)


def overwrite_days(spark: SparkSession, rows: DataFrame | None, path: str, schema,
                   partition_cols, days) -> None:
    """Replace each of ``days`` with its rows in ``rows`` (none if absent).

    One static-partition ``INSERT OVERWRITE`` per day through a catalog
    entry registered over ``path`` for the duration of the call. The day
    is the first partition column; further partition columns (such as a
    micro-batch id under the day) stay dynamic, and the entry's static
    overwrite mode makes each statement replace every sub-partition of its
    day, so a day can shrink or vanish. ``rows`` must not be read from
    ``path`` itself; pass a checkpointed frame. The entry is external, so
    dropping it leaves the data.
    """
    days = sorted({_as_date(d) for d in days})
    if not days:
        return
    day_col, rest = partition_cols[0], list(partition_cols[1:])
    name = f"barflow_tmp_{uuid.uuid4().hex[:10]}"
    fields = {f.name: f for f in schema.fields}
    data_cols = [f for f in schema.fields if f.name not in partition_cols]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    pddl = ", ".join(f"`{c}` {fields[c].dataType.simpleString() if c in fields else 'date'}"
                     for c in partition_cols)
    spark.sql(f"CREATE TABLE {name} ({ddl}, {pddl}) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'static') "
              f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_cols)}) "
              f"LOCATION '{path}'")
    view = f"{name}_rows"
    try:
        if rows is not None:
            rows.createOrReplaceTempView(view)
        select = ", ".join(f"`{c}`" for c in [f.name for f in data_cols] + rest)
        spec = ", ".join([f"`{day_col}` = DATE'{{d}}'"] + [f"`{c}`" for c in rest])
        for d in days:
            if rows is None:
                src = ", ".join(f"CAST(NULL AS {fields[c].dataType.simpleString()}) AS `{c}`"
                                for c in [f.name for f in data_cols] + rest)
                query = f"SELECT {src} WHERE false"
            else:
                query = f"SELECT {select} FROM {view} WHERE `{day_col}` = DATE'{d.isoformat()}'"
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION "
                      f"({spec.format(d=d.isoformat())}) {query}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(view)


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))
