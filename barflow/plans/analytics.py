"""Market analytics over the archived history (both history tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.time import NEW_YORK, SESSION_MINUTES, us_market_open
from barflow.functions.returns import simple_return, valid_open_close
from barflow.operators import daily as dl
from barflow.operators import recursive
from barflow.operators.candles import resample, weekly_candles as _weekly
from barflow.operators.movers import movers, period_prices
from barflow.plans.common import begin, history, table


def _daily(spark, tables_dir, with_volume=False) -> DataFrame:
    return dl.daily_bars(history(spark, tables_dir), with_volume)


def daily_return_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close daily return per symbol over both history tables."""
    begin(spark)
    return dl.with_previous(_daily(spark, tables_dir)).select(
        "symbol", "trade_date", "day_close", "prev_close", "daily_return")


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five- and twenty-day simple moving averages of the daily close."""
    begin(spark)
    return dl.moving_averages(_daily(spark, tables_dir))


def bollinger_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-day Bollinger bands (population deviation, width 2) of the daily close."""
    begin(spark)
    return dl.bollinger(_daily(spark, tables_dir))


def rolling_volatility_20d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of the last twenty daily log returns per symbol."""
    begin(spark)
    return dl.rolling_volatility(_daily(spark, tables_dir))


def range_breakouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose high or low breaks the previous twenty days' range."""
    begin(spark)
    return dl.range_breakouts(_daily(spark, tables_dir))


def overnight_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's first open against the previous day's last close."""
    begin(spark)
    return dl.overnight_gaps(_daily(spark, tables_dir))


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each symbol's daily close, with its dates."""
    begin(spark)
    return dl.max_drawdown(_daily(spark, tables_dir))


def ema_daily_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-day exponential moving average of the daily close, by recursion."""
    begin(spark)
    return recursive.ema(_daily(spark, tables_dir), span=20)


def rsi_14(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fourteen-day relative strength index with Wilder's smoothing."""
    begin(spark)
    return recursive.rsi(_daily(spark, tables_dir), n=14)


def realized_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intraday realized volatility from consecutive one-minute closes."""
    begin(spark)
    return dl.realized_volatility(history(spark, tables_dir))


def vwap_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted close per symbol and UTC day."""
    begin(spark)
    return dl.vwap(history(spark, tables_dir))


def weekly_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle per symbol and Monday-to-Sunday UTC week."""
    begin(spark)
    return _weekly(history(spark, tables_dir))


def intraday_resample(spark: SparkSession, tables_dir: str, width_minutes: int = 5) -> DataFrame:
    """Bars resampled to wider epoch-aligned windows (five minutes by default)."""
    begin(spark)
    return resample(history(spark, tables_dir), width_minutes)


def weekly_top_movers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top weekly gainers and losers per category, Monday-to-Sunday weeks."""
    begin(spark)
    m = movers(history(spark, tables_dir), None, False, k, period="week")
    return m.select("symbol", "category", "week_start",
                    F.col("open_price").alias("week_open"),
                    F.col("close_price").alias("week_close"),
                    "return_pct", "gain_rank", "loss_rank")


def _valid_day_prices(spark, tables_dir) -> DataFrame:
    p = period_prices(history(spark, tables_dir), "day").withColumnRenamed("_period", "trade_date")
    return p.where(valid_open_close("open_price", "close_price"))


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advancers, decliners and unchanged symbols per category and day."""
    begin(spark)
    return dl.market_breadth(_valid_day_prices(spark, tables_dir))


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weight daily index per category, chained from 100."""
    begin(spark)
    r = (_valid_day_prices(spark, tables_dir)
         .withColumn("return_pct", simple_return("close_price", "open_price"))
         .where(F.col("return_pct").isNotNull()))
    return dl.category_index(r)


def top_volume_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most traded symbols per category and day, ties kept."""
    begin(spark)
    return dl.top_volume(history(spark, tables_dir)).select(
        "category", "trade_date", "symbol", "total_volume", "volume_rank")


def session_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each US session that a stock or fund has bars for."""
    begin(spark)
    h = (table(spark, tables_dir, "session_history")
         .where(F.col("category").isin("stocks", "etfs") & us_market_open("timestamp")))
    return (h.groupBy("symbol", "category",
                      F.to_date(F.from_utc_timestamp("timestamp", NEW_YORK)).alias("session_day"))
            .agg(F.count_distinct(F.date_trunc("minute", "timestamp")).alias("covered_minutes"),
                 F.count(F.lit(1)).alias("bars"))
            .select("symbol", "category", "session_day", "covered_minutes",
                    (F.col("covered_minutes") / F.lit(float(SESSION_MINUTES))).alias("coverage"),
                    "bars"))


def session_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted close of stocks and funds over the New York session only.

    Pre- and post-market minutes and weekends are left out, which is the
    VWAP execution desks benchmark against. One row per symbol and New
    York session day with real close and volume.
    """
    begin(spark)
    h = (history(spark, tables_dir)
         .where(F.col("category").isin("stocks", "etfs") & us_market_open("timestamp")))
    return dl.vwap(h, day=F.to_date(F.from_utc_timestamp("timestamp", NEW_YORK))).withColumnRenamed(
        "trade_date", "session_day")


def gap_fill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each symbol's overnight gaps close within the same day.

    A gap day opens away from the previous close; it is filled when the
    day's range reaches back to that close. One row per symbol with at
    least one gap: gaps, filled, fill_rate, and the mean absolute gap.
    """
    begin(spark)
    return dl.gap_fills(_daily(spark, tables_dir))


def hourly_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each category's session volume traded in each New York hour.

    Over stocks and funds in regular hours: per category and New York hour
    of the session, total_volume, the number of session days with volume in
    that hour, and share = the hour's volume over the category's session
    volume. The intraday curve execution schedules follow.
    """
    begin(spark)
    return dl.hourly_profile(table(spark, tables_dir, "session_history"))
