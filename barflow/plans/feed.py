"""Queries over the topic logs and the vendor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import approx, messages, universe, vendor
from barflow.plans.common import begin, store, table
from barflow.session import new_run_dir
from barflow.sinks.tables import write_full


def _messages(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "quote_messages")


def decode_bar_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored record decoded; broken ones as rows of NULLs."""
    begin(spark)
    return messages.decode_messages(_messages(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot become bars, stored as a rejects table."""
    begin(spark)
    bad = messages.quarantine(_messages(spark, tables_dir))
    return store(spark, bad, "message_rejects")


def encode_bar_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot-table bars encoded as routed messages."""
    begin(spark)
    return messages.encode_bars(table(spark, tables_dir, "landed_bars"))


def dedupe_replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored (topic, partition, offset) of the topic logs once."""
    begin(spark)
    return messages.dedupe_replayed(table(spark, tables_dir, "quote_messages"))


def message_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, replays and holes per topic partition."""
    begin(spark)
    return messages.offset_audit(table(spark, tables_dir, "quote_messages"))


def message_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery delay of bar messages per topic and UTC day of the bar."""
    begin(spark)
    return messages.lag_report(_messages(spark, tables_dir))


def approx_distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct symbols per topic and broker day (HLL sketch)."""
    begin(spark)
    return approx.approx_distinct_symbols(table(spark, tables_dir, "quote_messages"))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of delivery lag per topic."""
    begin(spark)
    return approx.lag_quantiles(_messages(spark, tables_dir))


def heavy_hitter_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols carrying at least one percent of all keyed messages."""
    begin(spark)
    return approx.heavy_hitters(table(spark, tables_dir, "quote_messages"))


def approx_volume_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of bar volume per category."""
    begin(spark)
    return approx.volume_percentiles(table(spark, tables_dir, "landed_bars"))


def stratified_bar_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                          seed: int = 7) -> DataFrame:
    """About one percent of hot-table bars from every category, reproducible by seed."""
    begin(spark)
    return approx.stratified_sample(table(spark, tables_dir, "landed_bars"), fraction, seed)


def tag_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor bars of listed symbols with each listing's category."""
    begin(spark)
    pairs = universe.distinct_listings(table(spark, tables_dir, "listings"))
    return universe.tag_universe(table(spark, tables_dir, "vendor_minutes"), pairs)


def market_hours_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed vendor bars fetched in US regular hours; crypto at any time."""
    return universe.market_hours_gate(tag_universe(spark, tables_dir))


def poll_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's newest vendor bar per minute of fetch time."""
    begin(spark)
    return vendor.poll_snapshots(table(spark, tables_dir, "vendor_minutes"))


def publish_bar_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated, per-minute newest vendor bars as messages, stored by topic; many tasks write a topic."""
    gated = market_hours_gate(spark, tables_dir)
    newest = vendor.newest_per_minute(gated, ["symbol", "category"])
    msgs = vendor.to_messages(newest)
    path = new_run_dir(spark, "published_messages")
    write_full(msgs, path, "topic", ["key", "value"], by_range=True)
    return spark.read.parquet(path).select("topic", "key", "value")
