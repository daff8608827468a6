"""The running live path: input that arrives later, a stop, a crash."""

import threading
import time

import pytest
from pyspark.sql import functions as F

from barflow.operators.universe import distinct_listings, market_hours_gate, tag_universe
from barflow.sources.tables import read_table
from barflow.schemas import TABLE_SCHEMAS
from barflow.streaming import jobs
from barflow.streaming.live import start_live_feed

VALUES = ["open", "high", "low", "close", "volume"]


class Feed:
    """A folder of fetches, fed part by part, and the tables that the live path keeps of it."""

    def __init__(self, spark, tables, folder):
        self.spark, self.folder = spark, folder
        self.vendor, self.pairs = read_table(spark, tables, "vendor_minutes"), distinct_listings(read_table(spark, tables, "listings"))
        self.vendor.limit(0).write.parquet(f"{folder}/fetched")

    def arrive(self, part):
        rows = self.vendor.where(F.pmod(F.xxhash64("symbol", "fetched_at"), F.lit(4)) == part)
        rows.coalesce(1).write.mode("append").parquet(f"{self.folder}/fetched")

    def start(self):
        stream = self.spark.readStream.schema(TABLE_SCHEMAS["vendor_minutes"]).parquet(f"{self.folder}/fetched")
        return start_live_feed(stream, self.pairs, *(f"{self.folder}/{n}" for n in ("topics", "hot", "rejects", "progress")),
                               every="0 seconds")

    def check(self, parts):
        """Every passing fetch of the parts is stored exactly once."""
        sent = self.vendor.where(F.pmod(F.xxhash64("symbol", "fetched_at"), F.lit(4)).isin(parts))
        want = market_hours_gate(tag_universe(sent, self.pairs)).select(
            F.date_trunc("second", "Datetime").alias("timestamp"), "symbol", *(F.col(c.title()).alias(c) for c in VALUES), "category")
        got = self.spark.read.schema(jobs.INGEST_HOT_SCHEMA).parquet(f"{self.folder}/hot").select(*want.columns)
        assert want.count() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


@pytest.fixture()
def feed(spark, sf0001, scratch):
    return Feed(spark, sf0001, scratch)


def test_later_input_a_stop_and_a_resumption(feed):
    feed.arrive(0)
    running = feed.start()
    running.catch_up()
    feed.check([0])
    feed.arrive(1)
    running.catch_up()
    running.stop()
    feed.check([0, 1])
    feed.arrive(2)
    running = feed.start()
    running.catch_up()
    running.stop()
    feed.check([0, 1, 2])


def test_a_crash_after_writing_repeats_nothing(feed, monkeypatch):
    whole = jobs.ingest_batch_writer

    def failing(*paths):
        def write(batch, batch_id):
            whole(*paths)(batch, batch_id)
            raise RuntimeError("made for the test")  # written, but not yet recorded as done
        return write

    feed.arrive(0)
    monkeypatch.setattr(jobs, "ingest_batch_writer", failing)
    with pytest.raises(Exception, match="made for the test"):
        feed.start().run_until(threading.Event(), look=0.2)
    monkeypatch.setattr(jobs, "ingest_batch_writer", whole)
    feed.arrive(3)
    running, stop = feed.start(), threading.Event()
    threading.Thread(target=lambda: (time.sleep(1), running.catch_up(), stop.set())).start()
    running.run_until(stop, look=0.2)
    assert not running.publishing.isActive and not running.storing.isActive
    feed.check([0, 3])
