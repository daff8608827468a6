"""Pairwise return statistics within a category, computed block by block.

Correlating every pair of symbols in a category is all-pairs work. Rather
than joining returns to themselves per date (which materialises every
pair on every date), the symbols of a category are cut into blocks of at
most ``block_size``; each (block, block) pair becomes one task group that
holds just those symbols' return series, and computes all their pairs with
vectorised numpy over the dates. Work is spread evenly over
``B * (B + 1) / 2`` groups per category, each bounded by
``2 * block_size`` series, however many symbols a category has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


BLOCK_SIZE = 64
MIN_COMMON_DAYS = 10

PAIR_SCHEMA = ("category string, symbol_a string, symbol_b string, "
               "common_days bigint, correlation double")


def listed_returns(returns: DataFrame, pairs: DataFrame) -> DataFrame:
    """Daily returns tagged with each listed category of their symbol."""
    r = returns.where(F.col("daily_return").isNotNull()).select(
        "symbol", "trade_date", F.col("daily_return").alias("r"))
    return r.join(pairs, "symbol").select(
        "category", "symbol", "trade_date", "r")


def symbol_blocks(pairs: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Block number of each listed symbol within its category."""
    w = Window.partitionBy("category").orderBy("symbol")
    return (pairs.withColumn("_i", F.row_number().over(w) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("category")))
            .select("category", "symbol",
                    F.floor(F.col("_i") / block_size).cast("int").alias("block"),
                    F.ceil(F.col("_n") / F.lit(float(block_size))).cast("int").alias("n_blocks")))


def _pair_stats(min_days: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"category": pd.Series([], dtype=object),
                              "symbol_a": pd.Series([], dtype=object),
                              "symbol_b": pd.Series([], dtype=object),
                              "common_days": pd.Series([], dtype="int64"),
                              "correlation": pd.Series([], dtype="float64")})
        if pdf.empty:
            return empty
        cat = pdf["category"].iloc[0]
        lo, hi = int(pdf["g_lo"].iloc[0]), int(pdf["g_hi"].iloc[0])
        m = pdf.pivot_table(index="trade_date", columns="symbol", values="r", aggfunc="first")
        block_of = pdf.drop_duplicates("symbol").set_index("symbol")["block"]
        left = sorted(s for s in m.columns if block_of[s] == lo)
        right = sorted(s for s in m.columns if block_of[s] == hi)
        xr = m[right].to_numpy(dtype="float64")
        out = []
        for a in left:
            cand = [j for j, b in enumerate(right) if (lo != hi or b > a) and b != a]
            if not cand:
                continue
            xa = m[a].to_numpy(dtype="float64")[:, None]
            xb = xr[:, cand]
            mask = ~np.isnan(xa) & ~np.isnan(xb)
            n = mask.sum(axis=0)
            ok = n >= min_days
            if not ok.any():
                continue
            idx = np.flatnonzero(ok)
            mk = mask[:, idx]
            a_m = np.where(mk, xa, np.nan)
            b_m = np.where(mk, xb[:, idx], np.nan)
            da = a_m - np.nanmean(a_m, axis=0)
            db = b_m - np.nanmean(b_m, axis=0)
            sab = np.nansum(da * db, axis=0)
            saa = np.nansum(da * da, axis=0)
            sbb = np.nansum(db * db, axis=0)
            const = ((np.nanmax(a_m, axis=0) == np.nanmin(a_m, axis=0))
                     | (np.nanmax(b_m, axis=0) == np.nanmin(b_m, axis=0)))
            with np.errstate(invalid="ignore", divide="ignore"):
                corr = sab / np.sqrt(saa * sbb)
            for k, j in enumerate(idx):
                b = right[cand[j]]
                sa, sb = (a, b) if a < b else (b, a)
                out.append((cat, sa, sb, int(n[j]),
                            None if const[k] else float(corr[k])))
        if not out:
            return empty
        return pd.DataFrame(out, columns=list(empty.columns))
    return run


def correlation_pairs(listed: DataFrame, pairs: DataFrame,
                      block_size: int = BLOCK_SIZE,
                      min_days: int = MIN_COMMON_DAYS) -> DataFrame:
    """Pearson correlation over common dates for symbol pairs of a category.

    Pairs with fewer than ``min_days`` common dates are not output; a
    constant series on the common dates gives a NULL correlation.
    """
    blocks = symbol_blocks(pairs, block_size)
    tagged = listed.join(blocks, ["category", "symbol"])
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("_other")
    fanned = (tagged.select("*", other)
              .withColumn("g_lo", F.least("block", "_other"))
              .withColumn("g_hi", F.greatest("block", "_other"))
              .select("category", "g_lo", "g_hi", "symbol", "block", "trade_date", "r"))
    return (fanned.groupBy("category", "g_lo", "g_hi")
            .applyInPandas(_pair_stats(min_days), PAIR_SCHEMA))


def beta_to_category(listed: DataFrame, min_days: int = MIN_COMMON_DAYS) -> DataFrame:
    """Beta of each listed symbol's return on its category's mean return."""
    cat = (listed.groupBy("category", "trade_date").agg(F.avg("r").alias("m")))
    j = listed.join(cat, ["category", "trade_date"])
    return (j.groupBy("symbol", "category")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.covar_samp("r", "m").alias("_cov"),
                 F.var_samp("m").alias("_var"))
            .where(F.col("n_days") >= min_days)
            .select("symbol", "category", "n_days",
                    F.when(F.col("_var") != 0, F.col("_cov") / F.col("_var")).alias("beta")))
