"""Sketch-based aggregates: distinct counts, quantiles, heavy hitters, samples.

All are one-pass, mergeable aggregates: partial sketches are built per task
and merged after the shuffle, so memory per group is fixed by the sketch
size, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.aggregates import is_real
from barflow.functions.codec import value_text
from barflow.functions.time import utc_day
from barflow.operators.messages import decode_messages_with_broker, lag_seconds
from barflow.session import cut_lineage

# HLL sketch size (log2 of buckets): relative error about 1.04 / 2**7.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_symbols(msgs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct keys per topic and UTC day of broker time.

    DataSketches HLL keeps exact coupon lists for small sets, so small
    counts come out exact, and large ones within about 1% (lg_k = 14).
    """
    keyed = msgs.where(F.col("key").isNotNull()).select(
        "topic", utc_day("broker_ts").alias("broker_day"),
        value_text("key").alias("_sym"))
    return (keyed.groupBy("topic", "broker_day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("_sym", lg_k)).alias("approx_symbols"),
                 F.count(F.lit(1)).alias("messages")))


def volume_percentiles(bars: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th volume percentile per category."""
    v = bars.where(is_real("volume"))
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    return (v.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def lag_quantiles(msgs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 95th and 99th percentile of delivery lag per topic."""
    d = decode_messages_with_broker(msgs).where(F.col("timestamp").isNotNull())
    q = F.percentile_approx("_lag", [0.5, 0.95, 0.99], accuracy)
    return (d.withColumn("_lag", lag_seconds())
            .groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("topic", "n", F.col("_q")[0].alias("lag_p50"),
                    F.col("_q")[1].alias("lag_p95"), F.col("_q")[2].alias("lag_p99")))


def heavy_hitters(msgs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``min_share`` of all keyed records.

    Counting is a plain partial aggregate (a hot key collapses to one row
    per task before the shuffle); the total comes from the same counts, and
    only keys over the share leave the job.
    """
    counts = (msgs.where(F.col("key").isNotNull())
              .groupBy(value_text("key").alias("symbol"))
              .agg(F.count(F.lit(1)).alias("approx_messages")))
    # One row per key: kept so that the total and the cut read it, not the log.
    counts = cut_lineage(counts)
    total = counts.agg(F.sum("approx_messages")).first()[0] or 0
    return (counts.withColumn("share", F.col("approx_messages") / F.lit(float(total)))
            .where(F.col("share") >= min_share)
            .select("symbol", "approx_messages", "share"))


def repeatable_draw(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``_draw``, uniform in [0, 1), which depends on the row and the seed only.

    Rows equal in every column are numbered, so their draws are independent.
    """
    row = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rows.columns])
    numbered = rows.withColumn("_row", row).withColumn(
        "_copy", F.row_number().over(Window.partitionBy("_row").orderBy("_row")))
    draw = F.pmod(F.xxhash64("_row", "_copy"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return numbered.withColumn("_draw", draw).drop("_row", "_copy")


def stratified_sample(bars: DataFrame, fraction: float = 0.01, seed: int = 7,
                      by: str = "category", fractions: dict | None = None) -> DataFrame:
    """Bernoulli sample of each stratum, reproducible by seed.

    Every row is kept independently with its stratum's probability
    (``fractions`` by stratum value, else ``fraction``), so each stratum's
    sample size is binomial around its share. The same rows give the same
    sample, however they are split over files and tasks.
    """
    p = F.lit(float(fraction))
    if fractions:
        pairs = [x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))]
        p = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(by)), p)
    return repeatable_draw(bars, seed).where(F.col("_draw") < p).drop("_draw")
