"""Vendor-feed operators: per-minute snapshots and publishing as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.aggregates import is_real
from barflow.functions.codec import encode_key, encode_value
from barflow.functions.time import window_start
from barflow.schemas import VENDOR_COLUMNS


def newest_fetch_key() -> list:
    """Order of preference among fetches of one minute.

    Newest bar time, then latest fetch, then larger close, then larger
    volume, NULL and NaN counting lowest; the remaining fields settle exact
    ties so the choice never depends on row order.
    """
    def real_or_low(c):
        return [is_real(c), F.when(is_real(c), F.col(c))]
    return (["Datetime", "fetched_at"] + real_or_low("Close") + real_or_low("Volume")
            + real_or_low("Open") + real_or_low("High") + real_or_low("Low"))


def newest_per_minute(vendor: DataFrame, keys) -> DataFrame:
    """The preferred fetch per key and one-minute window of fetch time.

    A single struct maximum per group: partial aggregation keeps one row
    per group and task before the shuffle.
    """
    key = newest_fetch_key()
    row = F.struct(*[F.col(c) for c in VENDOR_COLUMNS])
    best = F.max_by(row, F.struct(*[k if not isinstance(k, str) else F.col(k) for k in key]))
    return (vendor.withColumn("window_start", window_start("fetched_at", 60))
            .groupBy("window_start", *keys).agg(best.alias("_r"))
            .select("window_start", *[F.col(k) for k in keys if k != "symbol"],
                    *[F.col("_r")[c].alias(c) for c in VENDOR_COLUMNS]))


def poll_snapshots(vendor: DataFrame) -> DataFrame:
    """Each symbol's newest vendor bar per minute of fetch time."""
    return newest_per_minute(vendor, ["symbol"]).select("window_start", *VENDOR_COLUMNS)


def to_messages(vendor_tagged: DataFrame) -> DataFrame:
    """Tagged vendor bars as routed JSON messages (topic = category)."""
    return vendor_tagged.select(
        F.col("category").alias("topic"), encode_key("symbol").alias("key"),
        encode_value("symbol", "Datetime", "Open", "High", "Low", "Close",
                     "Volume").alias("value"))
