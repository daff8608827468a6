"""Staging projection of a history table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage(history: DataFrame) -> DataFrame:
    """Rename the time to ``ts`` and type the five measures as doubles."""
    return history.select(
        F.col("timestamp").cast("timestamp").alias("ts"), "symbol",
        *[F.col(m).cast("double").alias(m)
          for m in ("open", "high", "low", "close", "volume")],
        "category", "seq")
