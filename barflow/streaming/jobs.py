"""Streaming jobs.

Every job writes through a checkpointed sink so that a restart resumes
from the last committed micro-batch:

* file sinks (exactly once through the sink's own log), or
* ``foreachBatch`` writers that key their output by batch (hot table and
  rejects: partitions ``bar_day``/``batch_id`` replaced on a re-run of the
  same batch), or upsert by key (running aggregates in update mode).

Windowed jobs emit closed windows in append mode behind a watermark. A
bounded replay (``availableNow``) ends with its last windows still open;
``drain_open_windows`` then computes those windows in batch from the same
rows -- only the windows the stream has not emitted -- so the replay's
output is complete.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.aggregates import (first_by_time, last_by_time, nan_max,
                                          nan_min, nan_sum)
from barflow.functions.codec import encode_key, encode_value
from barflow.functions.time import ts_literal, utc_day
from barflow.operators.messages import decode_with_meta, to_hot_bars, well_formed
from barflow.operators.universe import market_hours_gate
from barflow.operators.vendor import newest_fetch_key
from barflow.schemas import HISTORY_COLUMNS, MESSAGE_COLUMNS, TABLE_SCHEMAS, VENDOR_COLUMNS
from barflow.sinks.tables import BAR_DAY
from barflow.session import cut_lineage

HOT_BAR_COLUMNS = HISTORY_COLUMNS  # timestamp .. volume, category, seq


STATE_PARTITIONS_KEY = "spark.barflow.streaming.statePartitions"


def state_partitions(spark: SparkSession) -> int:
    """Partitions of a new query's state: the session setting, else one per core.

    Streaming state does not adapt at run time, and its partition count is
    fixed when a query first starts; one partition per core keeps every
    core busy without a state store per idle partition.
    """
    v = spark.conf.get(STATE_PARTITIONS_KEY, None)
    return int(v) if v else spark.sparkContext.defaultParallelism


def run_stream(writer, checkpoint: str, spark: SparkSession | None = None, every: str | None = None):
    """Run a query over all available input until it has caught up.

    With ``every``, such as "10 seconds", the query looks for new input at
    that interval until it is stopped, and is returned while it runs.

    A new query takes its state partition count from ``state_partitions``;
    a restarted one keeps the count stored in its checkpoint.
    """
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=every) if every else w.trigger(availableNow=True)
    if spark is None:
        q = w.start()
    else:
        key = "spark.sql.shuffle.partitions"
        before = spark.conf.get(key)
        spark.conf.set(key, str(state_partitions(spark)))
        try:
            q = w.start()
        finally:
            spark.conf.set(key, before)
    if not every:
        q.awaitTermination()
    return q


# -- ingest ---------------------------------------------------------------

def ingest_batch_writer(hot_path: str, rejects_path: str) -> Callable:
    """foreachBatch body: append well-formed bars, divert the rest.

    Output partitions are (bar_day, batch_id) for bars and batch_id for
    rejects, written with dynamic overwrite: re-running a batch after a
    failure replaces exactly what that batch wrote before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bars = (to_hot_bars(well_formed(batch))
                    .withColumn("landed_at", F.current_timestamp())
                    .withColumn(BAR_DAY, utc_day("timestamp"))
                    .withColumn("batch_id", F.lit(batch_id).cast("long")))
            (bars.repartitionByRange(BAR_DAY, "symbol", "timestamp")  # few files a day
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BAR_DAY, "batch_id").parquet(hot_path))
            rejects = (batch.where(F.col("symbol").isNull() | F.col("timestamp").isNull())
                       .select("topic", "topic_part", "log_offset", "broker_ts",
                               F.col("_text").alias("raw"))
                       .withColumn("batch_id", F.lit(batch_id).cast("long")))
            (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(rejects_path))
        finally:
            batch.unpersist()
    return write


def ingest_hot_bars(messages: DataFrame, hot_path: str, rejects_path: str,
                    checkpoint: str, every: str | None = None):
    """Decode the topic stream and append bars to the hot table.

    The hot table and the rejects table are created empty if missing, so
    they exist even before the first record arrives. ``every`` keeps the
    ingest running until it is stopped; see ``run_stream``.
    """
    spark = messages.sparkSession
    create_if_missing(spark, hot_path, INGEST_HOT_SCHEMA, [BAR_DAY, "batch_id"])
    create_if_missing(spark, rejects_path, INGEST_REJECTS_SCHEMA, "batch_id")
    decoded = decode_with_meta(messages)
    w = decoded.writeStream.foreachBatch(ingest_batch_writer(hot_path, rejects_path))
    return run_stream(w, checkpoint, messages.sparkSession, every)


def behind_watermark(decoded: DataFrame, newest_before: int | None, delay: str) -> DataFrame:
    """Rows of ``decoded`` less the bars that come too late.

    The watermark trails the newest bar time by ``delay``. It moves with
    every minute of broker time, so the result is the same however the log is
    cut into micro-batches. ``newest_before`` is the newest bar time of earlier
    batches in microseconds. Records without a bar time pass.
    """
    minute = F.date_trunc("minute", "broker_ts")
    newest = decoded.groupBy(minute.alias("_minute")).agg(F.max("timestamp").alias("_newest"))
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)  # a row a minute
    earlier = F.timestamp_micros(F.lit(newest_before).cast("long"))
    marks = newest.select("_minute", F.greatest(F.max("_newest").over(before), earlier).alias("_mark"))
    late = F.col("timestamp") < F.col("_mark") - F.expr(f"INTERVAL {delay}")
    return (decoded.withColumn("_minute", minute).join(marks, "_minute", "left")
            .where(~F.coalesce(late, F.lit(False))).select(*decoded.columns))


def ingest_late_filtered(messages: DataFrame, hot_path: str, rejects_path: str,
                         checkpoint: str, delay: str = "10 minutes"):
    """The ingest, dropping bars more than ``delay`` behind the newest bar time."""
    spark = messages.sparkSession
    create_if_missing(spark, hot_path, INGEST_HOT_SCHEMA, [BAR_DAY, "batch_id"])
    create_if_missing(spark, rejects_path, INGEST_REJECTS_SCHEMA, "batch_id")
    store = ingest_batch_writer(hot_path, rejects_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = (batch.sparkSession.read.schema(INGEST_HOT_SCHEMA).parquet(hot_path)
                  .where(F.col("batch_id") < batch_id).agg(F.unix_micros(F.max("timestamp"))).first()[0])
        store(behind_watermark(batch, newest, delay), batch_id)

    return run_stream(decode_with_meta(messages).writeStream.foreachBatch(write), checkpoint, spark)


# -- de-duplication ---------------------------------------------------------

def dedupe_messages(messages: DataFrame, out_path: str, checkpoint: str):
    """Each stored (topic, topic_part, log_offset) once, first arrival kept.

    The table of passed records is the memory: each micro-batch adds the
    records whose offset no earlier batch has stored, however late they
    come. A batch that runs again replaces what it wrote before.
    """
    keys = ["topic", "topic_part", "log_offset"]
    schema = T.StructType([*TABLE_SCHEMAS["quote_messages"], T.StructField("batch_id", T.LongType())])
    create_if_missing(messages.sparkSession, out_path, schema, "batch_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = (batch.sparkSession.read.schema(schema).parquet(out_path)
                  .where(F.col("batch_id") < batch_id).select(*keys))
        new = (batch.select(*MESSAGE_COLUMNS).dropDuplicates(keys).join(stored, keys, "left_anti")
               .withColumn("batch_id", F.lit(batch_id).cast("long")))
        (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_path))

    return run_stream(messages.writeStream.foreachBatch(write), checkpoint, messages.sparkSession)


# -- running aggregates in update mode ---------------------------------------

def create_if_missing(spark: SparkSession, path: str, schema, partition_col) -> None:
    """Create an empty partitioned table at ``path`` unless one exists."""
    cols = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    (spark.createDataFrame([], schema).write.mode("ignore")
     .partitionBy(*cols).parquet(path))


# The hot table as the ingest writes it: bars, write time, day and batch.
INGEST_HOT_SCHEMA = ("timestamp timestamp, symbol string, open double, high double, "
                     "low double, close double, volume double, category string, seq bigint, "
                     "landed_at timestamp, bar_day date, batch_id bigint")
INGEST_REJECTS_SCHEMA = ("topic string, topic_part int, log_offset bigint, "
                         "broker_ts timestamp, raw string, batch_id bigint")


def upsert_batch_writer(path: str, keys, partition_col: str, schema) -> Callable:
    """foreachBatch body for update mode: replace rows by key.

    Each emitted row carries the full current aggregate of its key, so an
    upsert (old rows of the touched partitions minus the emitted keys, plus
    the emitted rows) is idempotent when a batch is re-run.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is used twice; cached so that it is computed once. The
        # merged rows read the partitions they replace, so they are cut
        # from that lineage before the overwrite.
        new = batch.persist()
        try:
            parts = [r[0] for r in new.select(partition_col).distinct().collect()]
            if not parts:
                return
            old = (spark.read.schema(schema).parquet(path)
                   .where(F.col(partition_col).isin(parts)).select(*new.columns))
            merged = cut_lineage(old.join(new.select(*keys), keys, "left_anti").unionByName(new))
            (merged.repartition(partition_col).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
        finally:
            new.unpersist()
    return write


def live_candles(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Running daily candles per symbol, category (topic) and UTC day.

    Days are one-day event-time windows, so with a ``watermark`` the state
    of a day is dropped once bar time has moved that far past its end (and
    later bars of it are ignored); without one, every day stays open and
    the result counts every record.
    """
    d = well_formed(decode_with_meta(messages))
    if watermark:
        d = d.withWatermark("timestamp", watermark)
    return (d.groupBy("symbol", F.col("topic").alias("category"),
                      F.window("timestamp", "1 day").alias("_day"))
            .agg(nan_min("low").alias("day_low"), nan_max("high").alias("day_high"),
                 first_by_time("open", "timestamp", "log_offset").alias("day_open"),
                 last_by_time("close", "timestamp", "log_offset").alias("day_close"),
                 nan_sum("volume").alias("total_volume"),
                 F.count(F.lit(1)).alias("bars"))
            .select("symbol", "category", utc_day(F.col("_day.start")).alias("trade_date"),
                    "day_low", "day_high", "day_open", "day_close", "total_volume", "bars"))


LIVE_CANDLE_SCHEMA = ("symbol string, category string, trade_date date, day_low double, "
                      "day_high double, day_open double, day_close double, "
                      "total_volume double, bars bigint")
LATEST_PRICE_SCHEMA = ("symbol string, category string, timestamp timestamp, open double, "
                       "high double, low double, close double, volume double, seq bigint")


def run_live_candles(messages: DataFrame, out_path: str, checkpoint: str,
                     watermark: str | None = None):
    agg = live_candles(messages, watermark)
    create_if_missing(messages.sparkSession, out_path, LIVE_CANDLE_SCHEMA, "trade_date")
    w = (agg.writeStream.outputMode("update")
         .foreachBatch(upsert_batch_writer(out_path, ["symbol", "category", "trade_date"],
                                           "trade_date", LIVE_CANDLE_SCHEMA)))
    return run_stream(w, checkpoint, messages.sparkSession)


def latest_prices(messages: DataFrame) -> DataFrame:
    """Newest decoded price per symbol and category (topic)."""
    d = well_formed(decode_with_meta(messages))
    row = F.struct("timestamp", "open", "high", "low", "close", "volume",
                   F.col("log_offset").alias("seq"))
    best = F.max_by(row, F.struct("timestamp", "log_offset")).alias("_r")
    return (d.groupBy("symbol", F.col("topic").alias("category")).agg(best)
            .select("symbol", "category", *[F.col("_r")[c].alias(c) for c in
                    ("timestamp", "open", "high", "low", "close", "volume", "seq")]))


def run_latest_prices(messages: DataFrame, out_path: str, checkpoint: str):
    create_if_missing(messages.sparkSession, out_path, LATEST_PRICE_SCHEMA, "category")
    w = (latest_prices(messages).writeStream.outputMode("update")
         .foreachBatch(upsert_batch_writer(out_path, ["symbol", "category"], "category",
                                           LATEST_PRICE_SCHEMA)))
    return run_stream(w, checkpoint, messages.sparkSession)


# -- windows in append mode ---------------------------------------------------

def minute_snapshots(vendor: DataFrame, keys=("symbol",), delay: str = "10 minutes") -> DataFrame:
    """Newest fetch per key and one-minute window of fetch time."""
    key = newest_fetch_key()
    row = F.struct(*[F.col(c) for c in VENDOR_COLUMNS])
    best = F.max_by(row, F.struct(*[k if not isinstance(k, str) else F.col(k) for k in key]))
    return (vendor.withWatermark("fetched_at", delay)
            .groupBy(F.window("fetched_at", "1 minute"), *keys).agg(best.alias("_r"))
            .select(F.col("window.start").alias("window_start"),
                    *[F.col(k) for k in keys if k != "symbol"],
                    *[F.col("_r")[c].alias(c) for c in VENDOR_COLUMNS]))


def run_minute_snapshots(vendor: DataFrame, out_path: str, checkpoint: str,
                         delay: str = "10 minutes"):
    snaps = minute_snapshots(vendor, ("symbol",), delay)
    w = snaps.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return run_stream(w, checkpoint, vendor.sparkSession)


def topic_minute_counts(messages: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Records per topic and minute of broker time, with value and key counts."""
    v = F.col("value")
    return (messages.withWatermark("broker_ts", delay)
            .groupBy("topic", F.window("broker_ts", "1 minute"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(v.isNull() | (F.length(v) == 0), 1)).alias("null_values"),
                 F.size(F.collect_set("key")).cast("long").alias("keys"))
            .select("topic", F.col("window.start").alias("window_start"),
                    "messages", "null_values", "keys"))


def run_topic_minute_counts(messages: DataFrame, out_path: str, checkpoint: str,
                            delay: str = "10 minutes"):
    w = (topic_minute_counts(messages, delay).writeStream.format("parquet")
         .option("path", out_path).outputMode("append"))
    return run_stream(w, checkpoint, messages.sparkSession)


def gated_messages_stream(vendor: DataFrame, pairs: DataFrame,
                          delay: str = "10 minutes") -> DataFrame:
    """Listed, gated vendor fetches: newest per symbol, category and minute."""
    tagged = vendor.join(pairs, "symbol")
    gated = market_hours_gate(tagged)
    return minute_snapshots(gated, ("symbol", "category"), delay)


def run_publish(vendor: DataFrame, pairs: DataFrame, out_path: str, checkpoint: str,
                delay: str = "10 minutes"):
    msgs = with_window(gated_messages_stream(vendor, pairs, delay))
    w = (msgs.writeStream.format("parquet").option("path", out_path)
         .partitionBy("topic").outputMode("append"))
    return run_stream(w, checkpoint, vendor.sparkSession)


def with_window(newest: DataFrame) -> DataFrame:
    """Messages of the newest fetches, keeping the window each stands for."""
    return newest.select(
        "window_start", F.col("category").alias("topic"),
        encode_key("symbol").alias("key"),
        encode_value("symbol", "Datetime", "Open", "High", "Low", "Close",
                     "Volume").alias("value"))


def final_watermark(query) -> dt.datetime | None:
    """Event-time watermark the query reached (naive UTC), if it had one."""
    progress = query.lastProgress or {}
    wm = (progress.get("eventTime") or {}).get("watermark")
    if not wm:
        return None
    t = dt.datetime.fromisoformat(wm.replace("Z", "+00:00"))
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def open_window_rows(rows: DataFrame, time_col: str, query, width_seconds: int = 60) -> DataFrame:
    """Rows that can belong to a window the query has not emitted.

    A window still open ends after the final watermark, so it starts after
    the watermark minus one width; older rows are left out of the drain (the
    predicate reaches the Parquet scan).
    """
    wm = final_watermark(query)
    if wm is None:
        return rows
    return rows.where(F.col(time_col) >= ts_literal(wm - dt.timedelta(seconds=width_seconds)))


def drain_open_windows(batch_result: DataFrame, emitted: DataFrame, keys) -> DataFrame:
    """Windows of a finished bounded replay that the stream left open.

    ``batch_result`` is the same windowed computation run in batch over the
    replayed rows; rows whose key the stream already emitted are removed.
    """
    return batch_result.join(emitted.select(*keys).distinct(), list(keys), "left_anti")
