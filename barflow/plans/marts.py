"""The three marts: daily candles, session movers and crypto movers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.candles import daily_candles
from barflow.operators.movers import crypto_movers, session_movers
from barflow.operators.staging import stage
from barflow.plans.common import begin, store, table
from barflow.schemas import CANDLE_COLUMNS, CANDLE_SCHEMA, MOVER_SCHEMA


def agg_daily_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily candle per symbol over the whole session history.

    Categories are not output, so a symbol listed in two categories gives
    one candle. Stored in full, partitioned by trade_date.
    """
    begin(spark)
    candles = daily_candles(table(spark, tables_dir, "session_history"))
    return store(spark, candles.select(*CANDLE_COLUMNS), "candles",
                 "trade_date", ["symbol"], CANDLE_SCHEMA)


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five gainers and losers per session category and weekday."""
    begin(spark)
    m = session_movers(table(spark, tables_dir, "session_history"))
    return store(spark, m, "top_movers", "trade_day", ["category"], MOVER_SCHEMA)


def crypto_top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five crypto gainers and losers, every day of the week."""
    begin(spark)
    m = crypto_movers(table(spark, tables_dir, "crypto_history"))
    return store(spark, m, "crypto_top_movers", "trade_day", ["category"],
                 MOVER_SCHEMA)


STAGING_VIEWS = {"stg_ohlcv": "session_history", "crypto_stg_ohlcv": "crypto_history"}


def register_staging_views(spark: SparkSession, tables_dir: str) -> None:
    """Expose both history tables' staging projections by name (not stored)."""
    for view, name in STAGING_VIEWS.items():
        stage(table(spark, tables_dir, name)).createOrReplaceTempView(view)


def stage_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging view of the session history, exposed by name."""
    begin(spark)
    register_staging_views(spark, tables_dir)
    return spark.table("stg_ohlcv")
