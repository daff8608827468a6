"""Streams: restarts from the checkpoint, and final results equal batch."""

import datetime as dt
import math
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from barflow.operators.vendor import poll_snapshots
from barflow.plans import feed
from barflow.schemas import HISTORY_COLUMNS, MESSAGE_SCHEMA, VENDOR_COLUMNS, VENDOR_SCHEMA
from barflow.streaming import jobs
from tests.helpers import assert_same_rows, rows_of_spark
from tests.test_codec import FIELDS, py_decode
from pyspark.sql import functions as F


def _split(src: str, parts: int, order_by: str) -> tuple[str, list]:
    """Write the table's rows, in ``order_by`` order, as ``parts`` files."""
    t = pq.read_table(src).sort_by(order_by)
    d = tempfile.mkdtemp(prefix="barflow-src-")
    step = math.ceil(t.num_rows / parts)
    chunks = [t.slice(i * step, step) for i in range(parts)]
    return d, chunks


def _write(d, i, chunk):
    pq.write_table(chunk, f"{d}/part-{i:03d}.parquet")


def test_ingest_runs_until_stopped(spark, sf001):
    src, chunks = _split(f"{sf001}/quote_messages.parquet", 2, "broker_ts")
    work = tempfile.mkdtemp(prefix="barflow-run-")
    _write(src, 0, chunks[0])
    query = jobs.ingest_hot_bars(spark.readStream.schema(MESSAGE_SCHEMA).parquet(src), f"{work}/hot",
                                 f"{work}/rejects", f"{work}/ck", every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        _write(src, 1, chunks[1])
        query.processAllAvailable()
    finally:
        query.stop()
    stored = sum(spark.read.parquet(f"{work}/{t}").count() for t in ("hot", "rejects"))
    assert stored == spark.read.parquet(f"{sf001}/quote_messages.parquet").count()


def test_dedupe_across_restart(spark, sf001):
    src, chunks = _split(f"{sf001}/quote_messages.parquet", 2, "broker_ts")
    work = tempfile.mkdtemp(prefix="barflow-run-")
    out, ck = f"{work}/out", f"{work}/ck"
    stream = lambda: spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
    _write(src, 0, chunks[0])
    # The second file repeats the first file's records as replays.
    _write(src, 1, chunks[0])
    jobs.dedupe_messages(stream(), out, ck)
    _write(src, 2, chunks[1])
    jobs.dedupe_messages(stream(), out, ck)
    got = rows_of_spark(spark.read.parquet(out).drop("batch_id"))
    want = rows_of_spark(feed.dedupe_replayed_messages(spark, sf001))
    assert_same_rows(got, want, rel=0.0)


def test_first_arrival_is_kept_however_late(spark):
    src, work = tempfile.mkdtemp(prefix="barflow-src-"), tempfile.mkdtemp(prefix="barflow-run-")
    stream = lambda: spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
    for batch in ([(1, 20)], [(2, 5), (1, 20)], [(2, 5), (3, 21)]):  # offset, day of March
        rows = [("stocks", 0, o, b"A", b"{}", dt.datetime(2026, 3, d)) for o, d in batch]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        jobs.dedupe_messages(stream(), f"{work}/out", f"{work}/ck")
    assert sorted(r.log_offset for r in spark.read.parquet(f"{work}/out").collect()) == [1, 2, 3]


def _py_decoded_bars(tables):
    out = []
    for r in pq.read_table(f"{tables}/quote_messages.parquet").to_pylist():
        d, _ = py_decode(r["value"])
        if d["symbol"] is not None and d["timestamp"] is not None:
            out.append({**d, "category": r["topic"], "seq": r["log_offset"]})
    return out


def _nan_agg(values, pick):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    if any(math.isnan(v) for v in vals):
        return float("nan")
    return pick(vals)


def test_minute_snapshots_across_restart(spark, sf001):
    src, chunks = _split(f"{sf001}/vendor_minutes.parquet", 3, "fetched_at")
    work = tempfile.mkdtemp(prefix="barflow-run-")
    out, ck = f"{work}/out", f"{work}/ck"
    stream = lambda: (spark.readStream.schema(VENDOR_SCHEMA).option("maxFilesPerTrigger", 1)
                      .parquet(src))
    _write(src, 0, chunks[0])
    jobs.run_minute_snapshots(stream(), out, ck)
    _write(src, 1, chunks[1])
    _write(src, 2, chunks[2])
    jobs.run_minute_snapshots(stream(), out, ck)
    emitted = spark.read.parquet(out).select("window_start", *VENDOR_COLUMNS)
    batch = poll_snapshots(spark.read.parquet(f"{sf001}/vendor_minutes.parquet"))
    rest = jobs.drain_open_windows(batch, emitted, ["symbol", "window_start"])
    got = rows_of_spark(emitted.unionByName(rest))
    assert_same_rows(got, rows_of_spark(batch), rel=0.0)
    # No window is emitted twice.
    assert emitted.count() == emitted.select("symbol", "window_start").distinct().count()


def test_retention_and_compaction_on_ingest_output(spark, sf001):
    import datetime as dt
    from barflow.plans.common import latest_day, latest_instant
    from barflow.sinks import stores
    src, chunks = _split(f"{sf001}/quote_messages.parquet", 2, "broker_ts")
    for i, c in enumerate(chunks):
        _write(src, i, c)
    work = tempfile.mkdtemp(prefix="barflow-run-")
    hot = f"{work}/hot"
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.ingest_hot_bars(stream, hot, f"{work}/rejects", f"{work}/ck")
    before = stores.read_hot(spark, hot).select(*HISTORY_COLUMNS)
    schema = before.schema
    all_rows = rows_of_spark(before)
    last, now = latest_day(before), latest_instant(before)
    stores.compact_days(spark, hot, last, stores.INGEST_PARTITIONS)
    assert_same_rows(rows_of_spark(stores.read_hot(spark, hot).select(*HISTORY_COLUMNS)),
                     all_rows, rel=0.0)
    stores.expire_hot_rows(spark, hot, now, stores.INGEST_PARTITIONS)
    cutoff = now - dt.timedelta(days=1)
    want = rows_of_spark(spark.createDataFrame([r for r in all_rows if r[0] > cutoff], schema))
    got = rows_of_spark(stores.read_hot(spark, hot).select(*HISTORY_COLUMNS))
    assert 0 < len(got) < len(all_rows)
    assert_same_rows(got, want, rel=0.0)


def test_live_candles_with_generous_watermark_equal_without(spark, sf001):
    work = tempfile.mkdtemp(prefix="barflow-run-")
    stream = lambda: spark.readStream.schema(MESSAGE_SCHEMA).parquet(
        f"{sf001}/quote_messages.parque[t]")
    jobs.run_live_candles(stream(), f"{work}/a", f"{work}/cka")
    jobs.run_live_candles(stream(), f"{work}/b", f"{work}/ckb", watermark="400 days")
    read = lambda p: rows_of_spark(spark.read.schema(jobs.LIVE_CANDLE_SCHEMA).parquet(p))
    assert_same_rows(read(f"{work}/b"), read(f"{work}/a"), rel=0.0)


def test_ingest_creates_the_hot_table_before_any_record(spark):
    src = tempfile.mkdtemp(prefix="barflow-src-")
    work = tempfile.mkdtemp(prefix="barflow-run-")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
    jobs.ingest_hot_bars(stream, f"{work}/hot", f"{work}/rejects", f"{work}/ck")
    hot = spark.read.schema(jobs.INGEST_HOT_SCHEMA).parquet(f"{work}/hot")
    assert hot.count() == 0 and "batch_id" in hot.columns
