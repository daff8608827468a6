"""Jobs that bring stored tables up to date after missed, late or repeated loads.

Like the scheduled jobs, each first stages the tables it maintains into fresh
stores of the warehouse and returns the maintained table read back. The functions of
``barflow.sinks.repair`` do the same on existing stores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.time import as_date
from barflow.operators.candles import daily_candles
from barflow.operators.movers import crypto_movers, session_movers
from barflow.plans.common import begin, run_day, table
from barflow.schemas import (CANDLE_COLUMNS, CANDLE_SCHEMA, CRYPTO, HISTORY_COLUMNS,
                             SESSION_CATEGORIES)
from barflow.session import new_run_dir
from barflow.sinks import repair, stores
from barflow.sinks.tables import BAR_DAY, append, replace_days

HISTORIES = {"session_history": SESSION_CATEGORIES, "crypto_history": (CRYPTO,)}


def _stage(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    return {name: stores.stage_table(spark, table(spark, tables_dir, name), name, cluster_by=["symbol", "timestamp"])
            for name in HISTORIES}


def _both(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows of both history tables under the name of theirs."""
    named = [stores.read_history(spark, path, name).select(F.lit(name).alias("table_name"), *HISTORY_COLUMNS)
             for name, path in paths.items()]
    return named[0].unionByName(named[1])


def append_history_parity(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Append the day's session bars and the day before's crypto bars, replacing nothing."""
    begin(spark)
    hot = table(spark, tables_dir, "landed_bars")
    day = as_date(as_of) if as_of is not None else run_day(hot)
    paths = _stage(spark, tables_dir)
    stores.export_day(spark, hot, paths["session_history"], day, SESSION_CATEGORIES, add=True)
    stores.export_day(spark, hot, paths["crypto_history"], day - dt.timedelta(days=1), (CRYPTO,), add=True)
    return _both(spark, paths)


def history_catch_up_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every whole day of the hot table; days that retention trimmed go to ``refused_days``."""
    begin(spark)
    hot = table(spark, tables_dir, "landed_bars")
    paths, report = _stage(spark, tables_dir), new_run_dir(spark, "refused_days")
    for name, path in paths.items():
        refused = repair.catch_up_days(spark, hot, path, HISTORIES[name])
        append(refused.select(F.lit(name).alias("table_name"), "*"), report)
    return _both(spark, paths)


def late_bar_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add bars that landed after their day was archived, then refresh what they change."""
    begin(spark)
    hot = table(spark, tables_dir, "landed_bars")
    paths = _stage(spark, tables_dir)
    candles = stores.stage_table(spark, table(spark, tables_dir, "candle_board"), "candle_board",
                                 partition_col="trade_date", ts=None, cluster_by=["symbol"])
    crypto = F.col("category") == CRYPTO
    board = table(spark, tables_dir, "mover_board")
    boards = {name: stores.stage_table(spark, board.where(rows), name, partition_col="trade_day", ts=None,
                                       cluster_by=["category"])
              for name, rows in (("session_history", ~crypto), ("crypto_history", crypto))}
    for name, path in paths.items():
        backfill_in_place(spark, hot, name, path, boards[name], candles if name == "session_history" else None)
    return _both(spark, paths)


def backfill_in_place(spark: SparkSession, hot: DataFrame, name: str, history_path: str, board_path: str,
                      candle_path: str | None = None) -> None:
    """Add late bars to one history table and replace the marts' rows of the days that took some."""
    days = repair.add_late_bars(spark, hot, history_path, HISTORIES[name])
    if not days:
        return
    touched = (spark.read.schema(stores.store_schema(name)).parquet(history_path)
               .where(F.col(BAR_DAY).isin(days)).select(*HISTORY_COLUMNS))
    movers = session_movers if name == "session_history" else crypto_movers
    replace_days(spark, movers(touched), board_path, "trade_day", empty_days=days, cluster_by=["category"])
    if candle_path:
        replace_days(spark, daily_candles(touched).select(*CANDLE_COLUMNS), candle_path, "trade_date",
                     empty_days=days, cluster_by=["symbol"])


def candle_table_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trustworthy candle per symbol and day; those that disagree go to ``candle_quarantine``."""
    begin(spark)
    path = stores.stage_table(spark, table(spark, tables_dir, "candle_board"), "candle_board",
                              partition_col="trade_date", ts=None, cluster_by=["symbol"])
    repair.repair_candles(spark, daily_candles(table(spark, tables_dir, "session_history")), path,
                          new_run_dir(spark, "candle_quarantine"))
    return stores.read_store(spark, path, CANDLE_COLUMNS, CANDLE_SCHEMA)
