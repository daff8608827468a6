"""Catalog entries for the stored tables.

Stores are plain folders of Parquet files; registering them in the
session catalog lets SQL users query them by name and lets the jobs'
static-partition writes address single days.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from barflow.schemas import HOT_SCHEMA
from barflow.sinks.tables import BAR_DAY


def ensure_bar_table(spark: SparkSession, database: str, table: str, location: str,
                     schema=HOT_SCHEMA, partition_col: str = BAR_DAY) -> str:
    """Create the database and a day-partitioned bar table if missing.

    The table is external (its files stay at ``location``); partitions
    already present there are registered. Returns the qualified name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{partition_col}` date) "
              f"USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return f"{database}.{table}"
