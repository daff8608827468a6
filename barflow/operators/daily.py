"""Daily bars and the indicators computed over each symbol's days.

``daily_bars`` reduces bars to one row per symbol and UTC day (categories
merged): first open and last close with the seq tie-break, high and low
over real values; days whose close is not a real positive price are
dropped. Indicators then run as windows over one symbol's days in date
order. A window partition holds one row per day of one symbol, so its
size is bounded by the length of the history, not by the bar count: a
symbol with a third of all bars still has one row per day here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.aggregates import (first_by_time, is_real, last_by_time,
                                          real_max, real_min)
from barflow.functions.returns import valid_close
from barflow.functions.time import utc_day

def by_symbol():
    """A symbol's days in date order."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def daily_bars(bars: DataFrame, with_volume: bool = False) -> DataFrame:
    aggs = [first_by_time("open").alias("day_open"),
            last_by_time("close").alias("day_close"),
            real_max("high").alias("day_high"),
            real_min("low").alias("day_low")]
    if with_volume:
        aggs.append(F.sum(F.when(is_real("volume"), F.col("volume"))).alias("day_volume"))
    return (bars.withColumn("trade_date", utc_day("timestamp"))
            .groupBy("symbol", "trade_date").agg(*aggs)
            .where(valid_close("day_close")))


def with_previous(daily: DataFrame) -> DataFrame:
    """Adds prev_close (previous kept day) and daily_return."""
    prev = F.lag("day_close").over(by_symbol())
    return (daily.withColumn("prev_close", prev)
            .withColumn("daily_return",
                        (F.col("day_close") - F.col("prev_close")) / F.col("prev_close")))


def _rows(n_back: int, n_fwd: int = 0):
    return by_symbol().rowsBetween(-n_back, n_fwd)


def moving_averages(daily: DataFrame, spans=(5, 20)) -> DataFrame:
    out = daily
    for n in spans:
        w = _rows(n - 1)
        out = out.withColumn(f"sma_{n}", F.when(F.count("day_close").over(w) == n,
                                                F.avg("day_close").over(w)))
    return out.select("symbol", "trade_date", "day_close", *[f"sma_{n}" for n in spans])


def bollinger(daily: DataFrame, n: int = 20, width: float = 2.0) -> DataFrame:
    w = _rows(n - 1)
    mid, sd = F.avg("day_close").over(w), F.stddev_pop("day_close").over(w)
    return (daily.withColumn("_n", F.count("day_close").over(w))
            .withColumn("middle", mid).withColumn("_sd", sd)
            .where(F.col("_n") == n)
            .select("symbol", "trade_date", "day_close", "middle",
                    (F.col("middle") + width * F.col("_sd")).alias("upper"),
                    (F.col("middle") - width * F.col("_sd")).alias("lower")))


def rolling_volatility(daily: DataFrame, n: int = 20) -> DataFrame:
    """Sample deviation of the last ``n`` daily log returns."""
    r = F.log(F.col("day_close") / F.lag("day_close").over(by_symbol()))
    w = _rows(n - 1)
    return (daily.withColumn("_r", r)
            .withColumn("vol_20d" if n == 20 else f"vol_{n}d",
                        F.when(F.count("_r").over(w) == n, F.stddev_samp("_r").over(w)))
            .select("symbol", "trade_date", "vol_20d" if n == 20 else f"vol_{n}d"))


def range_breakouts(daily: DataFrame, n: int = 20) -> DataFrame:
    w = by_symbol().rowsBetween(-n, -1)
    d = (daily.withColumn("_n", F.count(F.lit(1)).over(w))
         .withColumn("prior_high", F.max("day_high").over(w))
         .withColumn("prior_low", F.min("day_low").over(w))
         .where(F.col("_n") == n))
    kinds = F.array(F.when(F.col("day_high") > F.col("prior_high"), F.lit("high")),
                    F.when(F.col("day_low") < F.col("prior_low"), F.lit("low")))
    return (d.withColumn("kind", F.explode(F.array_compact(kinds)))
            .select("symbol", "trade_date", "kind", "day_high", "day_low",
                    "prior_high", "prior_low"))


def overnight_gaps(daily: DataFrame) -> DataFrame:
    d = with_previous(daily)
    return (d.where(F.col("prev_close").isNotNull() & is_real("day_open"))
            .select("symbol", "trade_date", "day_open", "prev_close",
                    ((F.col("day_open") - F.col("prev_close")) / F.col("prev_close")).alias("gap")))


def max_drawdown(daily: DataFrame) -> DataFrame:
    """Largest fall from a running peak of the daily close, per symbol.

    Running maxima are non-decreasing, so the days sharing one running-max
    value form a run whose first day is the peak.
    """
    running = F.max("day_close").over(by_symbol().rowsBetween(Window.unboundedPreceding, 0))
    d = (daily.withColumn("_peak", running)
         .withColumn("_dd", (F.col("_peak") - F.col("day_close")) / F.col("_peak"))
         .withColumn("_peak_date", F.min("trade_date").over(Window.partitionBy("symbol", "_peak"))))
    worst = F.min_by(F.struct("trade_date", "_peak_date"),
                     F.struct(-F.col("_dd"), F.col("trade_date")))
    return (d.groupBy("symbol")
            .agg(F.max("_dd").alias("max_drawdown"), worst.alias("_w"),
                 F.count(F.lit(1)).alias("days"))
            .select("symbol", "max_drawdown", F.col("_w._peak_date").alias("peak_date"),
                    F.col("_w.trade_date").alias("trough_date"), "days"))


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Intraday realized volatility from consecutive one-minute closes.

    Bars are first reduced to one per symbol and time (highest seq), so the
    ordered window per symbol-day holds at most one row per distinct time.
    """
    per_time = (bars.groupBy("symbol", "timestamp")
                .agg(F.max_by("close", F.struct("seq", F.col("close").isNotNull(), "close"))
                     .alias("close"))
                .where(valid_close("close"))
                .withColumn("trade_date", utc_day("timestamp")))
    w = Window.partitionBy("symbol", "trade_date").orderBy("timestamp")
    r = F.log(F.col("close") / F.lag("close").over(w))
    return (per_time.withColumn("_r", r).groupBy("symbol", "trade_date")
            .agg(F.count("_r").alias("n_returns"),
                 F.sqrt(F.sum(F.col("_r") * F.col("_r"))).alias("realized_vol"))
            .where(F.col("n_returns") >= 1))


def vwap(bars: DataFrame, day=None) -> DataFrame:
    """Volume-weighted close per symbol and day (UTC unless ``day`` given)."""
    b = bars.where(is_real("close") & is_real("volume"))
    d = utc_day("timestamp") if day is None else day
    return (b.groupBy("symbol", d.alias("trade_date"))
            .agg(F.sum("volume").alias("total_volume"),
                 F.sum(F.col("close") * F.col("volume")).alias("_pv"))
            .select("symbol", "trade_date", "total_volume",
                    F.when(F.col("total_volume") != 0,
                           F.col("_pv") / F.col("total_volume")).alias("vwap")))


def market_breadth(prices: DataFrame) -> DataFrame:
    """Advancers, decliners and unchanged per category and day.

    ``prices``: symbol, category, trade_date, open_price, close_price.
    """
    o, c = F.col("open_price"), F.col("close_price")
    return (prices.groupBy("category", "trade_date")
            .agg(F.count(F.when(c > o, 1)).alias("advancers"),
                 F.count(F.when(c < o, 1)).alias("decliners"),
                 F.count(F.when(c == o, 1)).alias("unchanged"))
            .withColumn("symbols", F.col("advancers") + F.col("decliners") + F.col("unchanged")))


def top_volume(bars: DataFrame, k: int = 5) -> DataFrame:
    v = (bars.where(is_real("volume"))
         .groupBy("category", utc_day("timestamp").alias("trade_date"), "symbol")
         .agg(F.sum("volume").alias("total_volume")))
    w = Window.partitionBy("category", "trade_date").orderBy(F.desc("total_volume"))
    return (v.withColumn("volume_rank", F.rank().over(w).cast("long"))
            .where(F.col("volume_rank") <= k))


def category_index(returns: DataFrame, base: float = 100.0) -> DataFrame:
    """Equal-weight daily index per category, chained from ``base``.

    ``returns``: category, trade_date, return_pct (one per symbol-day and
    category). The chain is an exact running product over the category's
    days, a window holding one row per day.
    """
    daily = (returns.groupBy("category", "trade_date")
             .agg(F.count(F.lit(1)).alias("members"),
                  F.avg("return_pct").alias("mean_return")))
    w = (Window.partitionBy("category").orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    level = base * F.product(1 + F.col("mean_return")).over(w)
    return daily.withColumn("index_level", level).select(
        "category", "trade_date", "members", "mean_return", "index_level")


def gap_fills(daily: DataFrame) -> DataFrame:
    """Gap days per symbol and how many were filled the same day.

    A gap is a day whose real open differs from the previous kept close;
    it is filled when the day's low (for an up gap) or high (for a down
    gap) reaches the previous close.
    """
    d = with_previous(daily).where(F.col("prev_close").isNotNull() & is_real("day_open")
                                   & (F.col("day_open") != F.col("prev_close")))
    up = F.col("day_open") > F.col("prev_close")
    filled = F.when(up, F.col("day_low") <= F.col("prev_close")).otherwise(
        F.col("day_high") >= F.col("prev_close"))
    gap = F.abs(F.col("day_open") - F.col("prev_close")) / F.col("prev_close")
    return (d.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("gaps"),
                 F.count(F.when(filled, 1)).alias("filled"),
                 F.avg(gap).alias("mean_abs_gap"))
            .withColumn("fill_rate", F.col("filled") / F.col("gaps"))
            .select("symbol", "gaps", "filled", "fill_rate", "mean_abs_gap"))


def hourly_profile(bars: DataFrame) -> DataFrame:
    """Session volume per category and New York hour, and its share.

    Bars roll up to (category, hour, session day) first, then to (category,
    hour); the category totals come from that small result.
    """
    from barflow.functions.time import new_york_time, us_market_open
    b = bars.where(F.col("category").isin("stocks", "etfs") & us_market_open("timestamp")
                   & is_real("volume"))
    t = new_york_time("timestamp")
    per_day = (b.groupBy("category", F.hour(t).alias("ny_hour"), F.to_date(t).alias("_day"))
               .agg(F.sum("volume").alias("_v")))
    per_hour = (per_day.groupBy("category", "ny_hour")
                .agg(F.sum("_v").alias("total_volume"), F.count(F.lit(1)).alias("days")))
    totals = per_hour.groupBy("category").agg(F.sum("total_volume").alias("_cat"))
    return (per_hour.join(totals, "category")
            .select("category", "ny_hour", "total_volume", "days",
                    F.when(F.col("_cat") != 0, F.col("total_volume") / F.col("_cat")).alias("share")))
