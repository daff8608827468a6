"""Data-quality reports and audits over bar tables and marts.

Each report is one or two aggregates keyed by (category or symbol, day);
distinct counts use struct tuples so that NULL counts as a value, and
Spark's grouping normalises NaN so that NaN equals NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.aggregates import is_nan, is_real, null_safe_distinct_count
from barflow.functions.returns import is_finite
from barflow.functions.time import ts_literal, utc_day
from barflow.schemas import HOT_COLUMNS, MEASURES, PRICES, SESSION_CATEGORIES, CRYPTO

EPOCH_FLOOR = "2000-01-01 00:00:00"
BLANK = r"^\s*$"


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _any(cols, pred) -> F.Column:
    out = None
    for c in cols:
        p = pred(F.col(c))
        out = p if out is None else (out | p)
    return out


def blank_symbol(c="symbol") -> F.Column:
    return F.coalesce(F.col(c).rlike(BLANK), F.lit(False))


def before_2000(c="timestamp") -> F.Column:
    return F.col(c) < ts_literal(EPOCH_FLOOR)


def _real_lt(a: str, b: str) -> F.Column:
    # IEEE comparison: a NaN on either side is not "below".
    return is_real(a) & is_real(b) & (F.col(a) < F.col(b))


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Daily quality counts per category of a bar table."""
    all_cols = [F.col(c) for c in bars.columns]
    return (bars.withColumn("bar_day", utc_day("timestamp"))
            .groupBy("category", "bar_day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 _count_if(_any(MEASURES, lambda c: c.isNull())).alias("null_measures"),
                 _count_if(_any(MEASURES, lambda c: is_nan(c))).alias("nan_measures"),
                 _count_if(_any(PRICES, lambda c: F.coalesce(c == 0, F.lit(False)))).alias("zero_prices"),
                 _count_if(_real_lt("high", "low")).alias("inverted"),
                 _count_if(blank_symbol()).alias("empty_symbols"),
                 _count_if(before_2000()).alias("epoch_rows"),
                 F.count_distinct(F.struct(*all_cols)).alias("_distinct"))
            .withColumn("exact_repeats", F.col("rows") - F.col("_distinct"))
            .drop("_distinct"))


# Price-bar rules, checked in this order; the first that fails is the reason.
INVALID_BAR_RULES = [
    "empty_symbol", "epoch_time", "missing_value", "nan_value",
    "non_positive_price", "negative_volume", "high_below_low",
    "open_outside_range", "close_outside_range",
]


def invalid_reason(df: DataFrame) -> F.Column:
    o, h, l, c, v = (F.col(x) for x in MEASURES)
    checks = {
        "empty_symbol": blank_symbol(),
        "epoch_time": before_2000(),
        "missing_value": _any(MEASURES, lambda x: x.isNull()),
        "nan_value": _any(MEASURES, lambda x: is_nan(x)),
        "non_positive_price": _any(PRICES, lambda x: x <= 0),
        "negative_volume": v < 0,
        "high_below_low": h < l,
        "open_outside_range": (o < l) | (o > h),
        "close_outside_range": (c < l) | (c > h),
    }
    expr = None
    for rule in INVALID_BAR_RULES:
        expr = (F.when(checks[rule], F.lit(rule)) if expr is None
                else expr.when(checks[rule], F.lit(rule)))
    return expr


def invalid_bar_rows(bars: DataFrame) -> DataFrame:
    """Rows breaking a price-bar rule, with the first broken rule."""
    return (bars.withColumn("reason", invalid_reason(bars))
            .where(F.col("reason").isNotNull()))


def duplicate_bar_report(bars: DataFrame) -> DataFrame:
    """How a bar table repeats bars, per symbol, category and day.

    A staged rollup instead of four distinct counts over raw rows: rows
    collapse to distinct stored rows (copies merge map-side), then to
    distinct (time, values) tuples, then to bar times; distinct seqs come
    from their own narrow aggregate. Each stage shuffles reduced rows.
    """
    keys = ["symbol", "category", "bar_day"]
    b = bars.withColumn("bar_day", utc_day("timestamp"))
    other = [c for c in b.columns if c not in keys + ["timestamp"] + MEASURES]
    stored = (b.groupBy(*keys, "timestamp", *MEASURES, *other)
              .agg(F.count(F.lit(1)).alias("_copies")))
    tuples = (stored.groupBy(*keys, "timestamp", *MEASURES)
              .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_stored")))
    times = (tuples.groupBy(*keys, "timestamp")
             .agg(F.sum("_rows").alias("_rows"), F.sum("_stored").alias("_stored"),
                  F.count(F.lit(1)).alias("_tuples")))
    per_day = (times.groupBy(*keys)
               .agg(F.sum("_rows").cast("long").alias("rows"),
                    F.sum("_stored").cast("long").alias("_distinct_rows"),
                    F.count(F.lit(1)).alias("minute_keys"),
                    F.sum("_tuples").cast("long").alias("_tuples"),
                    _count_if(F.col("_tuples") > 1).alias("revised")))
    seqs = (b.groupBy(*keys, "seq").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("_seqs")))
    return (per_day.join(seqs, keys)
            .select(*keys, "rows",
                    (F.col("rows") - F.col("_distinct_rows")).alias("stored_twice"),
                    "minute_keys",
                    (F.col("_seqs") - F.col("_tuples")).alias("resent"),
                    "revised"))


def resolve_revised_bars(bars: DataFrame) -> DataFrame:
    """Latest revision of each (symbol, category, timestamp).

    Greatest seq wins, then the latest landed_at, then the greatest batch;
    one struct maximum per key, computed map-side before the shuffle.
    """
    rest = [c for c in HOT_COLUMNS if c not in ("seq", "landed_at", "batch_id")]
    best = F.max(F.struct("seq", "landed_at", "batch_id", *rest)).alias("_r")
    return (bars.groupBy("symbol", "category", "timestamp").agg(best)
            .select(*[F.col("_r")[c].alias(c) for c in HOT_COLUMNS]))


def latest_bar(bars: DataFrame) -> DataFrame:
    """Newest bar per symbol: greatest timestamp, then seq, then landed_at."""
    rest = [c for c in HOT_COLUMNS if c not in ("timestamp", "seq", "landed_at")]
    best = F.max(F.struct("timestamp", "seq", "landed_at", *rest)).alias("_r")
    return (bars.groupBy("symbol").agg(best)
            .select(*[F.col("_r")[c].alias(c) for c in HOT_COLUMNS]))


def late_bar_report(bars: DataFrame, cutoff_minutes: int = 0) -> DataFrame:
    """Bars that landed after their day's export ran, per category and day.

    Session days are exported at the end of the day, crypto days at the end
    of the following day.
    """
    day = utc_day("timestamp")
    day_end = F.date_add(day, 1).cast("timestamp")
    grace = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(cutoff_minutes))
    deadline = (F.when(F.col("category").isin(list(SESSION_CATEGORIES)), day_end)
                .when(F.col("category") == CRYPTO, F.date_add(day, 2).cast("timestamp")))
    late = F.col("landed_at") > (deadline + grace)
    delay = F.unix_micros("landed_at") - F.unix_micros("timestamp")
    return (bars.where(late).withColumn("bar_day", day)
            .groupBy("category", "bar_day")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 (F.max(delay) / F.lit(1e6)).alias("max_delay_s")))


def symbol_activity_summary(bars: DataFrame) -> DataFrame:
    """Activity profile per symbol and category, as a staged rollup.

    Rows collapse to one per bar time, then one per day, then one per
    symbol: each stage shuffles narrow, already-reduced rows, where a plain
    aggregate with two distinct counts would replicate every input row.
    """
    per_time = (bars.groupBy("symbol", "category", "timestamp")
                .agg(F.count(F.lit(1)).alias("_n"), F.max("landed_at").alias("_landed")))
    per_day = (per_time.groupBy("symbol", "category", utc_day("timestamp").alias("_day"))
               .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
                    F.sum("_n").alias("_n"), F.count("timestamp").alias("_times"),
                    F.max("_landed").alias("_landed")))
    return (per_day.groupBy("symbol", "category")
            .agg(F.min("_first").alias("first_bar"), F.max("_last").alias("last_bar"),
                 F.count("_day").alias("active_days"), F.sum("_n").cast("long").alias("bars"),
                 F.sum("_times").cast("long").alias("distinct_times"),
                 F.max("_landed").alias("last_landed")))


def feed_gap_report(bars: DataFrame) -> DataFrame:
    """Largest silence between consecutive distinct bar times per day.

    Times are made distinct first (an aggregate), so the ordered window
    that follows holds at most one row per distinct time of a symbol-day.
    """
    keys = ["symbol", "category", "bar_day"]
    times = (bars.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
             .select("symbol", "category", utc_day("timestamp").alias("bar_day"),
                     "timestamp").distinct())
    w = Window.partitionBy(*keys).orderBy("timestamp")
    g = (times.withColumn("_prev", F.lag("timestamp").over(w))
         .withColumn("_gap", (F.unix_micros("timestamp") - F.unix_micros("_prev")) / F.lit(1e6)))
    first_largest = F.min_by(
        "_prev", F.struct(F.coalesce(-F.col("_gap"), F.lit(float("inf"))), "timestamp"))
    return (g.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("bars"),
                 F.max("_gap").alias("max_gap_s"),
                 first_largest.alias("gap_start")))


def candle_board_conflicts(candles: DataFrame) -> DataFrame:
    return (candles.groupBy("symbol", "trade_date")
            .agg(F.count(F.lit(1)).alias("copies"),
                 null_safe_distinct_count(*candles.columns).alias("variants"))
            .where(F.col("copies") > 1))


def movers_board_audit(board: DataFrame, k: int = 5) -> DataFrame:
    """Consistency counts of a movers table per (trade_day, category)."""
    keys = ["trade_day", "category"]
    ret = F.when(is_real("return_pct"), F.col("return_pct"))
    w = Window.partitionBy(*keys)
    exp_gain = F.when(ret.isNull(), F.lit(1)).otherwise(
        F.rank().over(w.orderBy(ret.desc_nulls_last())))
    exp_loss = F.when(ret.isNull(), F.lit(1)).otherwise(
        F.rank().over(w.orderBy(ret.asc_nulls_last())))
    calc = F.try_divide(F.col("close_price") - F.col("open_price"), F.col("open_price"))
    close_enough = F.abs(F.col("return_pct") - calc) <= F.lit(1e-9) * F.abs(calc)
    bad_return = F.when(F.col("return_pct").isNull(), is_finite(calc)).otherwise(
        ~F.coalesce(close_enough, F.lit(False)))
    sym_counts = F.count(F.lit(1)).over(Window.partitionBy(*keys, "symbol"))
    first_of_sym = F.row_number().over(Window.partitionBy(*keys, "symbol").orderBy("gain_rank"))
    flagged = board.select(
        *keys,
        ((F.col("gain_rank") > k) & (F.col("loss_rank") > k)).alias("_stale"),
        ((F.col("gain_rank") != exp_gain) | (F.col("loss_rank") != exp_loss)).alias("_bad_rank"),
        bad_return.alias("_bad_ret"),
        ((sym_counts > 1) & (first_of_sym == 1)).alias("_dup_key"))
    return (flagged.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"),
                 _count_if(F.col("_dup_key")).alias("dup_keys"),
                 _count_if(F.col("_stale")).alias("stale_rows"),
                 _count_if(F.coalesce(F.col("_bad_rank"), F.lit(True))).alias("bad_ranks"),
                 _count_if(F.col("_bad_ret")).alias("bad_returns")))


def history_reload_days(tables: dict[str, DataFrame]) -> DataFrame:
    """Days whose seq values are stored more than once, per history table."""
    parts = []
    for name, df in tables.items():
        parts.append(df.select(F.lit(name).alias("table_name"),
                               utc_day("timestamp").alias("bar_day"), "seq"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return (u.groupBy("table_name", "bar_day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("seq").alias("distinct_seqs"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_seqs"))
            .where(F.col("repeated_rows") > 0)
            .withColumn("load_factor", F.col("rows") / F.col("distinct_seqs")))


def export_reconciliation(hot: DataFrame, hist: DataFrame) -> DataFrame:
    """Hot table against history per (category, day): counts and seq sets.

    Both sides are reduced to (category, day, seq) with a row count before
    one full outer join on that key; the join input is bounded by distinct
    seqs, not by rows.
    """
    keys = ["category", "bar_day"]

    def side(df, tag):
        return (df.select("category", utc_day("timestamp").alias("bar_day"), "seq")
                .groupBy(*keys, "seq").agg(F.count(F.lit(1)).alias(f"_{tag}_n")))

    j = side(hot, "hot").join(side(hist, "hist"), keys + ["seq"], "full_outer")
    hot_n, hist_n = F.col("_hot_n"), F.col("_hist_n")
    out = (j.groupBy(*keys)
           .agg(F.coalesce(F.sum(hot_n), F.lit(0)).cast("long").alias("hot_rows"),
                F.coalesce(F.sum(hist_n), F.lit(0)).cast("long").alias("history_rows"),
                F.count(F.when(hot_n.isNotNull() & F.col("seq").isNotNull(), 1)).alias("hot_seqs"),
                F.count(F.when(hist_n.isNotNull() & F.col("seq").isNotNull(), 1)).alias("history_seqs"),
                F.count(F.when(hot_n.isNotNull() & hist_n.isNull(), 1)).alias("only_hot"),
                F.count(F.when(hist_n.isNotNull() & hot_n.isNull(), 1)).alias("only_history")))
    status = (F.when(F.col("history_rows") == 0, "missing")
              .when(F.col("hot_rows") == 0, "not_in_hot")
              .when((F.col("only_hot") == 0) & (F.col("only_history") == 0)
                    & (F.col("history_rows") == F.col("hot_rows")), "match")
              .otherwise("differs"))
    return out.withColumn("status", status)
