"""The live path as two chained streams that run until they are stopped.

Fetched vendor bars are tagged with their listings, gated by market hours and
published to the topic log. A second stream reads the log and appends the bars
to the hot table. The log between them keeps either from waiting for the other.

Nothing is lost or repeated over a stop or a crash. The log is a file sink:
readers see a micro-batch only once the sink's own record names it, and a batch
that runs again is not added twice. The hot table holds each micro-batch in
partitions of its own, which a batch that runs again replaces.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barflow.functions.codec import encode_key, encode_value
from barflow.operators.universe import market_hours_gate
from barflow.schemas import TABLE_SCHEMAS
from barflow.streaming.jobs import create_if_missing, ingest_hot_bars, run_stream


def fetched_messages(vendor: DataFrame, pairs: DataFrame) -> DataFrame:
    """One topic record per fetched bar and listed category; none is dropped for being late.

    Bar times are cut to whole seconds. The time of the fetch orders records,
    so that of two fetches of a bar the later one counts as newer.
    """
    sent = market_hours_gate(vendor.join(pairs, "symbol"))
    return sent.select(
        F.col("category").alias("topic"), F.lit(0).alias("topic_part"), F.unix_micros("fetched_at").alias("log_offset"),
        encode_key("symbol").alias("key"),
        encode_value("symbol", F.date_trunc("second", "Datetime"), "Open", "High", "Low", "Close", "Volume").alias("value"),
        F.col("fetched_at").alias("broker_ts"))


@dataclass
class LiveFeed:
    """Both running streams of the live path."""

    publishing: StreamingQuery
    storing: StreamingQuery

    def catch_up(self) -> None:
        """Wait until all input there is now has reached the hot table."""
        self.publishing.processAllAvailable()
        self.storing.processAllAvailable()

    def stop(self) -> None:
        """Stop publishing, let what is published reach the hot table, then stop storing."""
        try:
            self.publishing.stop()
            if self.storing.isActive:
                self.storing.processAllAvailable()
        finally:
            self.storing.stop()

    def run_until(self, stop: threading.Event, look: float = 1.0) -> None:
        """Keep both running until ``stop`` is set. If one fails, the other ends and the error is raised."""
        try:
            while not stop.wait(look):
                for query in (self.publishing, self.storing):
                    if not query.isActive:
                        raise query.exception() or RuntimeError(f"stream {query.id} was stopped from outside")
        finally:
            self.stop()


def start_live_feed(vendor: DataFrame, pairs: DataFrame, log_path: str, hot_path: str, rejects_path: str,
                    checkpoint: str, every: str = "10 seconds", files_per_batch: int = 100) -> LiveFeed:
    """Start the live path, or resume it from ``checkpoint``, looking for new input at each interval.

    ``vendor`` is a stream of fetched bars, ``pairs`` the listed (symbol,
    category) pairs. The topic log and the hot table are created if missing.
    """
    spark = vendor.sparkSession
    schema = TABLE_SCHEMAS["quote_messages"]
    create_if_missing(spark, log_path, schema, "topic")
    messages = fetched_messages(vendor, pairs)
    publishing = run_stream(
        messages.writeStream.format("parquet").option("path", log_path).partitionBy("topic").outputMode("append"),
        f"{checkpoint}/publishing", spark, every)
    # A partition column comes last when files are read, and an empty log does not tell that it is one.
    last = StructType([f for f in schema if f.name != "topic"] + [schema["topic"]])
    log = spark.readStream.schema(last).option("maxFilesPerTrigger", files_per_batch).parquet(log_path)
    try:
        storing = ingest_hot_bars(log, hot_path, rejects_path, f"{checkpoint}/storing", every)
    except Exception:
        publishing.stop()
        raise
    return LiveFeed(publishing, storing)
