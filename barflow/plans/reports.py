"""Reports and audits over the hot table, history and marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.time import on_day
from barflow.operators import drift, quality
from barflow.operators.candles import daily_candles
from barflow.operators.movers import crypto_movers, session_movers
from barflow.operators.universe import distinct_listings, unknown_symbols as _unknown
from barflow.plans.common import begin, run_day, store, table
from barflow.schemas import CANDLE_COLUMNS, CRYPTO, MOVER_COLUMNS


def bar_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quality counts per category of the hot table."""
    begin(spark)
    return quality.bar_quality_report(table(spark, tables_dir, "landed_bars"))


def invalid_bar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot-table bars breaking a price-bar rule, stored as a rejects table."""
    begin(spark)
    bad = quality.invalid_bar_rows(table(spark, tables_dir, "landed_bars"))
    return store(spark, bad, "bar_rejects")


def duplicate_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the hot table repeats bars per symbol, category and day: copies, re-sends, revisions."""
    begin(spark)
    return quality.duplicate_bar_report(table(spark, tables_dir, "landed_bars"))


def resolve_revised_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest revision of every (symbol, category, bar time) in the hot table."""
    begin(spark)
    return quality.resolve_revised_bars(table(spark, tables_dir, "landed_bars"))


def latest_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest bar of every symbol in the hot table, categories merged."""
    begin(spark)
    return quality.latest_bar(table(spark, tables_dir, "landed_bars"))


def late_bar_report(spark: SparkSession, tables_dir: str,
                    cutoff_minutes: int = 0) -> DataFrame:
    """Hot-table bars that landed after their day's export ran, per category and day."""
    begin(spark)
    return quality.late_bar_report(table(spark, tables_dir, "landed_bars"), cutoff_minutes)


def symbol_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last bar, active days and bar counts per symbol and category."""
    begin(spark)
    return quality.symbol_activity_summary(table(spark, tables_dir, "landed_bars"))


def feed_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest silence between consecutive bar times per symbol, category and day."""
    begin(spark)
    return quality.feed_gap_report(table(spark, tables_dir, "landed_bars"))


def candle_board_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-days held more than once in the candle table, copies and variants."""
    begin(spark)
    return quality.candle_board_conflicts(table(spark, tables_dir, "candle_board"))


def movers_board_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, duplicate-key, stale-row, rank and return checks of the movers table."""
    begin(spark)
    return quality.movers_board_audit(table(spark, tables_dir, "mover_board"))


def history_reload_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History days whose seq values are stored more than once."""
    begin(spark)
    return quality.history_reload_days({
        "session_history": table(spark, tables_dir, "session_history"),
        "crypto_history": table(spark, tables_dir, "crypto_history")})


def export_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot table against both history tables per category and day."""
    begin(spark)
    hist = table(spark, tables_dir, "session_history").unionByName(
        table(spark, tables_dir, "crypto_history"))
    return quality.export_reconciliation(table(spark, tables_dir, "landed_bars"), hist)


def unknown_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot-table bars whose (symbol, category) is not listed, per pair."""
    begin(spark)
    return _unknown(table(spark, tables_dir, "landed_bars"),
                    distinct_listings(table(spark, tables_dir, "listings")))


def live_candles(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Running candles of one day straight from the hot table.

    ``as_of`` defaults to the latest UTC day in the hot table.
    """
    begin(spark)
    hot = table(spark, tables_dir, "landed_bars")
    day = as_of or run_day(hot)
    return daily_candles(hot.where(on_day("timestamp", day)), by_category=True,
                         with_bars=True)


def mart_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mart and day, whether the stored candles and movers still follow from the history."""
    begin(spark)
    session = table(spark, tables_dir, "session_history")
    board = table(spark, tables_dir, "mover_board")
    is_crypto = F.col("category").eqNullSafe(CRYPTO)
    mover_keys = ["symbol", "category", "trade_day"]
    marts = {
        "candles": drift.mart_drift(daily_candles(session).select(*CANDLE_COLUMNS),
                                    table(spark, tables_dir, "candle_board"), ["symbol", "trade_date"], "trade_date"),
        "session_movers": drift.mart_drift(session_movers(session).select(*MOVER_COLUMNS),
                                           board.where(~is_crypto), mover_keys, "trade_day"),
        "crypto_movers": drift.mart_drift(
            crypto_movers(table(spark, tables_dir, "crypto_history")).select(*MOVER_COLUMNS),
            board.where(is_crypto), mover_keys, "trade_day"),
    }
    return reduce(DataFrame.unionByName, (d.select(F.lit(mart).alias("mart"), "*") for mart, d in marts.items()))
