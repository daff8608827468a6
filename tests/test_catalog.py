"""Catalog registration, staging views and JDBC day predicates."""

import datetime as dt

from barflow.plans import marts
from barflow.sinks import stores
from barflow.sinks.catalog import ensure_bar_table
from barflow.sources.jdbc import day_predicates


def test_ensure_bar_table_registers_existing_days(spark, sf001):
    hot = spark.read.parquet(f"{sf001}/landed_bars.parquet")
    path = stores.stage_table(spark, hot, "landed_bars")
    name = ensure_bar_table(spark, "barflow_test", "hot_bars", path)
    assert spark.table(name).count() == hot.count()
    # A second call changes nothing.
    ensure_bar_table(spark, "barflow_test", "hot_bars", path)
    assert spark.table(name).count() == hot.count()
    days = spark.sql(f"SHOW PARTITIONS {name}").count()
    assert days == hot.selectExpr("to_date(timestamp)").distinct().count()


def test_staging_views_by_name(spark, sf001):
    marts.stage_bars(spark, sf001)
    assert spark.table("crypto_stg_ohlcv").columns[0] == "ts"
    assert spark.table("stg_ohlcv").count() == spark.read.parquet(
        f"{sf001}/session_history.parquet").count()


def test_day_predicates_cover_each_day_once():
    p = day_predicates(dt.date(2026, 3, 27), dt.date(2026, 3, 29))
    assert len(p) == 3
    assert p[0] == "timestamp >= '2026-03-27 00:00:00' AND timestamp < '2026-03-28 00:00:00'"
