"""Candles: OHLCV aggregates of bars over a day, a week or a fixed window.

One ``groupBy().agg()`` per candle: first open and last close come from
ordered aggregates (``min_by``/``max_by`` over ``(timestamp, seq)``), so no
window sort runs before the aggregate, and partial aggregation collapses
each group map-side before the shuffle -- a hot symbol costs one partial row
per map task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.aggregates import (first_by_time, last_by_time, nan_max,
                                          nan_min, nan_sum)
from barflow.functions.time import utc_day, week_start, window_start


def ohlcv_aggs(prefix: str = "", names=None) -> list:
    n = names or {"low": f"{prefix}low", "high": f"{prefix}high",
                  "open": f"{prefix}open", "close": f"{prefix}close",
                  "volume": f"{prefix}volume"}
    return [
        nan_min("low").alias(n["low"]),
        nan_max("high").alias(n["high"]),
        first_by_time("open").alias(n["open"]),
        last_by_time("close").alias(n["close"]),
        nan_sum("volume").alias(n["volume"]),
    ]


def daily_candles(bars: DataFrame, by_category: bool = False,
                  with_bars: bool = False) -> DataFrame:
    """One candle per symbol (and category, if asked) and UTC day.

    Low and high ignore NULLs and turn NaN if any input is NaN; open is the
    earliest bar's (timestamp ties to the lowest seq), close the latest's
    (ties to the highest seq), returned as is even when NULL or NaN; volume
    sums every row, repeats included.
    """
    keys = ["symbol"] + (["category"] if by_category else [])
    aggs = ohlcv_aggs(names={"low": "day_low", "high": "day_high",
                             "open": "day_open", "close": "day_close",
                             "volume": "total_volume"})
    if with_bars:
        aggs.append(F.count(F.lit(1)).alias("bars"))
    out = (bars.withColumn("trade_date", utc_day("timestamp"))
           .groupBy(*keys, "trade_date").agg(*aggs))
    cols = keys + ["trade_date", "day_low", "day_high", "day_open",
                   "day_close", "total_volume"] + (["bars"] if with_bars else [])
    return out.select(*cols)


def weekly_candles(bars: DataFrame) -> DataFrame:
    """One candle per symbol and Monday-to-Sunday UTC week.

    A rollup of daily candles: bars reduce to one row per symbol-day (with
    the ordering keys of the day's first and last bar), and the week
    combines at most seven such rows. The distinct day count becomes a
    plain row count, with no row replication.
    """
    first_key = F.min(F.struct("timestamp", "seq", F.col("open").isNull(), "open")).alias("_fk")
    last_key = F.max(F.struct("timestamp", "seq", F.col("close").isNotNull(), "close")).alias("_lk")
    daily = (bars.withColumn("_day", utc_day("timestamp"))
             .groupBy("symbol", "_day")
             .agg(first_by_time("open").alias("open"), last_by_time("close").alias("close"),
                  nan_max("high").alias("high"), nan_min("low").alias("low"),
                  nan_sum("volume").alias("volume"), first_key, last_key))
    return (daily.withColumn("week_start", week_start("_day"))
            .groupBy("symbol", "week_start")
            .agg(F.min_by("open", "_fk").alias("open"),
                 nan_max("high").alias("high"),
                 nan_min("low").alias("low"),
                 F.max_by("close", "_lk").alias("close"),
                 nan_sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("trading_days"))
            .select("symbol", "week_start", "open", "high", "low", "close",
                    "volume", "trading_days"))


def resample(bars: DataFrame, width_minutes: int = 5) -> DataFrame:
    """Wider bars per symbol over epoch-aligned [start, start + width)."""
    b = bars.withColumn("window_start",
                        window_start("timestamp", width_minutes * 60))
    return (b.groupBy("symbol", "window_start")
            .agg(first_by_time("open").alias("open"),
                 nan_max("high").alias("high"),
                 nan_min("low").alias("low"),
                 last_by_time("close").alias("close"),
                 nan_sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("bars"))
            .select("symbol", "window_start", "open", "high", "low", "close",
                    "volume", "bars"))
