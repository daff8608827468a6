"""Comparison of a stored mart with what its sources give now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOLERANCE = 1e-9  # relative difference up to which two doubles count as equal


def _same(a: Column, b: Column) -> Column:
    """Equal up to rounding; NULL equals only NULL, and NaN only NaN."""
    apart = F.abs(a - b)
    near = (apart < float("inf")) & (apart <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)))  # NaN exceeds infinity
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def mart_drift(fresh: DataFrame, stored: DataFrame, keys: list[str], day: str) -> DataFrame:
    """Per day: rows of both tables, and those missing, surplus, changed or repeated.

    ``fresh`` has one row per key, ``day`` among its columns ``keys``. Equal stored rows are
    counted before they are joined, so a key stored many times stays one row.
    """
    values = [c for c in fresh.columns if c not in keys]
    new = fresh.select(F.struct(*keys).alias("k"), F.struct(*values).alias("new"))
    old = (stored.groupBy(*keys, *values).agg(F.count("*").alias("copies"))
           .select(F.struct(*keys).alias("k"), F.struct(*values).alias("old"), "copies"))
    both = new.alias("n").join(old.alias("o"), F.col("n.k") == F.col("o.k"), "full")
    same = F.lit(True)
    for c in values:
        same = same & _same(F.col(f"new.{c}"), F.col(f"old.{c}"))
    differs = F.col("new").isNotNull() & F.col("old").isNotNull() & ~same
    per_key = (both.select(F.coalesce("n.k", "o.k").alias("k"), F.col("new").isNotNull().cast("long").alias("fresh"),
                           F.coalesce("copies", F.lit(0)).alias("copies"), differs.alias("differs"))
               .groupBy("k").agg(F.max("fresh").alias("fresh"), F.sum("copies").alias("stored"),
                                 F.sum(F.when(F.col("differs"), F.col("copies")).otherwise(0)).alias("changed")))
    is_fresh, is_stored = F.col("fresh") > 0, F.col("stored") > 0
    return per_key.groupBy(F.col(f"k.{day}").alias("day")).agg(
        F.sum("fresh").alias("fresh_rows"), F.sum("stored").alias("stored_rows"),
        F.count_if(~is_stored).alias("missing"),
        F.sum(F.when(~is_fresh, F.col("stored")).otherwise(0)).alias("surplus"),
        F.sum("changed").alias("changed"),
        F.sum(F.when(is_stored, F.col("stored") - 1).otherwise(0)).alias("repeated"))
