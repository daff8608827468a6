"""Scheduled jobs: exports, candle and movers refreshes, table upkeep.

Each job has two forms:

* ``*_in_place(spark, ..., paths, day)`` -- the job a deployment
  schedules. It runs on existing day-partitioned stores and reads and
  writes only the days it owns (one day of history, one day of candles,
  the lookback days of movers), so its cost follows the day, not the
  table.
* ``name(spark, tables_dir)`` -- the same job over tables held as flat
  files: the tables it maintains are first staged into fresh stores of the
  warehouse (``tables_dir`` is never written), the in-place job runs, and
  the maintained table is returned read back.

The run date ``as_of`` defaults to the latest UTC day holding a bar in the
hot table; retention's ``now`` to the newest bar time; compaction's
``before`` to the latest day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.time import as_date, on_or_after_day
from barflow.operators.candles import daily_candles
from barflow.operators.movers import crypto_movers, session_movers
from barflow.plans.common import begin, run_day, run_instant, table
from barflow.session import cut_lineage
from barflow.schemas import (CANDLE_COLUMNS, CANDLE_SCHEMA, CRYPTO, MOVER_COLUMNS,
                             MOVER_SCHEMA, SESSION_CATEGORIES)
from barflow.sinks import stores
from barflow.sinks.tables import append, replace_days

LOOKBACK_DAYS = 1


def _as_of(hot: DataFrame, as_of) -> dt.date:
    return as_date(as_of) if as_of is not None else run_day(hot)


def _stage_history(spark, tables_dir, name) -> str:
    return stores.stage_table(spark, table(spark, tables_dir, name), name,
                              cluster_by=["symbol", "timestamp"])


def _stage_mart(spark, df: DataFrame, name: str, day_col: str, cluster_by) -> str:
    return stores.stage_table(spark, df, name, partition_col=day_col, ts=None,
                              cluster_by=cluster_by)


def export_session_day(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Archive one UTC day of session-category bars into session history."""
    begin(spark)
    hot = table(spark, tables_dir, "landed_bars")
    day = _as_of(hot, as_of)
    path = _stage_history(spark, tables_dir, "session_history")
    stores.export_day(spark, hot, path, day, SESSION_CATEGORIES)
    return stores.read_history(spark, path, "session_history")


def export_crypto_day(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Archive the previous UTC day of crypto bars into crypto history."""
    begin(spark)
    hot = table(spark, tables_dir, "landed_bars")
    day = _as_of(hot, as_of) - dt.timedelta(days=1)
    path = _stage_history(spark, tables_dir, "crypto_history")
    stores.export_day(spark, hot, path, day, (CRYPTO,))
    return stores.read_history(spark, path, "crypto_history")


def session_day_in_place(spark: SparkSession, hot: DataFrame, history_path: str,
                         candle_path: str, day) -> None:
    """Archive ``day``'s session bars, then replace that day's candles."""
    day = as_date(day)
    stores.export_day(spark, hot, history_path, day, SESSION_CATEGORIES)
    fresh = daily_candles(stores.read_history_days(spark, history_path, day=day))
    replace_days(spark, fresh.select(*CANDLE_COLUMNS), candle_path, "trade_date",
                 empty_days=[day], cluster_by=["symbol"])


def session_daily_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Archive today's session bars, then replace today's candles."""
    begin(spark)
    hot = table(spark, tables_dir, "landed_bars")
    day = _as_of(hot, as_of)
    hist_path = _stage_history(spark, tables_dir, "session_history")
    candle_path = _stage_mart(spark, table(spark, tables_dir, "candle_board"),
                              "candle_board", "trade_date", ["symbol"])
    session_day_in_place(spark, hot, hist_path, candle_path, day)
    return stores.read_store(spark, candle_path, CANDLE_COLUMNS, CANDLE_SCHEMA)


def _refresh_movers(spark, board_path: str, new: DataFrame, window_start: dt.date) -> None:
    """Replace every movers day on or after ``window_start`` with ``new``."""
    old_days = [d for d in stores.store_days(spark, board_path, "trade_day")
                if d >= window_start]
    replace_days(spark, new, board_path, "trade_day", empty_days=old_days,
                 cluster_by=["category"])


def _since(start: dt.date):
    return on_or_after_day("timestamp", start)


def movers_refresh_in_place(spark: SparkSession, history: DataFrame, board_path: str,
                            as_of, lookback_days: int = LOOKBACK_DAYS) -> None:
    """Recompute session movers from ``as_of - lookback_days`` on; replace those days."""
    start = as_date(as_of) - dt.timedelta(days=lookback_days)
    _refresh_movers(spark, board_path, session_movers(history.where(_since(start))), start)


def movers_refresh_job(spark: SparkSession, tables_dir: str, as_of=None,
                       lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Recompute session movers for the lookback window and replace its days."""
    begin(spark)
    day = _as_of(table(spark, tables_dir, "landed_bars"), as_of)
    old = table(spark, tables_dir, "mover_board").where(
        F.col("category").isin(list(SESSION_CATEGORIES)))
    board = _stage_mart(spark, old, "top_movers", "trade_day", ["category"])
    movers_refresh_in_place(spark, table(spark, tables_dir, "session_history"), board,
                            day, lookback_days)
    return stores.read_store(spark, board, MOVER_COLUMNS, MOVER_SCHEMA)


def crypto_day_in_place(spark: SparkSession, hot: DataFrame, history_path: str,
                        board_path: str, as_of) -> None:
    """Archive the day before ``as_of`` of crypto, then refresh crypto movers."""
    start = as_date(as_of) - dt.timedelta(days=1)
    stores.export_day(spark, hot, history_path, start, (CRYPTO,))
    hist = stores.read_history_days(spark, history_path, since=start, name="crypto_history")
    _refresh_movers(spark, board_path, crypto_movers(hist), start)


def crypto_daily_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Archive yesterday's crypto bars, then refresh crypto movers from it."""
    begin(spark)
    hot = table(spark, tables_dir, "landed_bars")
    day = _as_of(hot, as_of)
    hist_path = _stage_history(spark, tables_dir, "crypto_history")
    old = table(spark, tables_dir, "mover_board").where(F.col("category") == CRYPTO)
    board = _stage_mart(spark, old, "crypto_top_movers", "trade_day", ["category"])
    crypto_day_in_place(spark, hot, hist_path, board, day)
    return stores.read_store(spark, board, MOVER_COLUMNS, MOVER_SCHEMA)


def merge_movers_in_place(spark: SparkSession, history: DataFrame, board_path: str,
                          as_of, lookback_days: int = LOOKBACK_DAYS) -> None:
    """Upsert session movers from ``as_of - lookback_days`` on into the board."""
    start = as_date(as_of) - dt.timedelta(days=lookback_days)
    merge_into(spark, board_path, session_movers(history.where(_since(start))),
               ["symbol", "trade_day", "category"], "trade_day")


def merge_movers_board(spark: SparkSession, tables_dir: str, as_of=None,
                       lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Upsert recomputed session movers on (symbol, trade_day, category).

    Never deletes: an old row whose key the new result lacks keeps its
    old ranks. Only the days the new rows touch are rewritten.
    """
    begin(spark)
    day = _as_of(table(spark, tables_dir, "landed_bars"), as_of)
    old = table(spark, tables_dir, "mover_board").where(
        F.col("category").isin(list(SESSION_CATEGORIES)))
    board = _stage_mart(spark, old, "top_movers", "trade_day", ["category"])
    merge_movers_in_place(spark, table(spark, tables_dir, "session_history"), board, day,
                          lookback_days)
    return stores.read_store(spark, board, MOVER_COLUMNS, MOVER_SCHEMA)


def merge_into(spark: SparkSession, path: str, new: DataFrame, keys, day_col: str) -> None:
    """Upsert ``new`` into the day-partitioned table at ``path``.

    For the days ``new`` touches: old rows whose key is absent from ``new``,
    plus all of ``new``. The merged days are checkpointed before the
    partition overwrite, so the write never reads the files it replaces.
    """
    new = cut_lineage(new)
    days = [r[0] for r in new.select(day_col).distinct().collect()]
    if not days:
        return
    old = (spark.read.schema(new.schema).parquet(path)
           .where(F.col(day_col).isin(days)).select(*new.columns))
    merged = old.join(new.select(*keys), keys, "left_anti").unionByName(new)
    merged = cut_lineage(merged)
    replace_days(spark, merged, path, day_col, cluster_by=["category"])


def append_candles_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append candles over all session history to the candle table, no key."""
    begin(spark)
    path = _stage_mart(spark, table(spark, tables_dir, "candle_board"),
                       "candle_board", "trade_date", ["symbol"])
    fresh = daily_candles(table(spark, tables_dir, "session_history")).select(*CANDLE_COLUMNS)
    append(fresh, path, "trade_date", ["symbol"])
    return stores.read_store(spark, path, CANDLE_COLUMNS, CANDLE_SCHEMA)


def hot_table_retention(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Expire hot rows one day after their bar time."""
    begin(spark)
    hot = table(spark, tables_dir, "landed_bars")
    now = now or run_instant(hot)
    path = stores.stage_table(spark, hot, "landed_bars", cluster_by=["symbol", "timestamp"])
    stores.expire_hot_rows(spark, path, now)
    return stores.read_hot(spark, path)


def compact_hot_table(spark: SparkSession, tables_dir: str, before=None) -> DataFrame:
    """Rewrite closed hot-table days sorted by symbol and time."""
    begin(spark)
    hot = table(spark, tables_dir, "landed_bars")
    before = as_date(before) if before is not None else run_day(hot)
    path = stores.stage_table(spark, hot, "landed_bars")
    stores.compact_days(spark, path, before)
    return stores.read_hot(spark, path)


def history_dedupe_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the copies repeated day loads left in the session history."""
    begin(spark)
    path = _stage_history(spark, tables_dir, "session_history")
    stores.dedupe_days(spark, path)
    return stores.read_history(spark, path)
