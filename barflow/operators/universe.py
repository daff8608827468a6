"""The listed universe: tagging bars with categories, market-hours gate.

The listings table is a dimension: one row per listed (symbol, category),
growing with the number of instruments, not with bars. Spark broadcasts it
while its bytes are below ``spark.sql.autoBroadcastJoinThreshold``, and joins
by shuffling beyond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.time import us_market_open
from barflow.schemas import CRYPTO, VENDOR_COLUMNS

def distinct_listings(listings: DataFrame) -> DataFrame:
    """Distinct (symbol, category) pairs; a listing written twice counts once."""
    return listings.select("symbol", "category").distinct()


def tag_universe(vendor: DataFrame, pairs: DataFrame) -> DataFrame:
    """Vendor bars of listed symbols, one row per listed category."""
    return (vendor.join(pairs, "symbol", "inner")
            .select(*VENDOR_COLUMNS, "category"))


def market_hours_gate(tagged: DataFrame, time_col: str = "fetched_at") -> DataFrame:
    """Crypto at any time; other categories in US regular hours only."""
    return tagged.where((F.col("category") == CRYPTO) | us_market_open(time_col))


def unknown_symbols(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Bars whose (symbol, category) is not listed, counted per pair."""
    unknown = bars.join(pairs, ["symbol", "category"], "left_anti")
    listed_syms = pairs.select("symbol").distinct().withColumn("_listed", F.lit(True))
    agg = (unknown.groupBy("symbol", "category")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.min("timestamp").alias("first_seen"),
                F.max("timestamp").alias("last_seen")))
    return (agg.join(listed_syms, "symbol", "left")
            .select("symbol", "category", "rows", "first_seen", "last_seen",
                    F.coalesce("_listed", F.lit(False)).alias("listed_elsewhere")))
