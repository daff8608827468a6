"""Price alerts on the message stream that stay right whatever order records come in.

Per category, symbol and UTC day, the alert is the first bar whose close lies
five percent or more away from the day's first open. A late record may move
that open or be that bar itself, so each key keeps the bars that can still
matter, in time order:

* all priced bars before the opening one, in case an earlier open arrives;
* after it, only closes that set a new high or low. The first close beyond any
  bound is one of these.

An alert that a late record changes is written anew; one that it removes is
written without a time.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from barflow.functions.time import utc_day
from barflow.operators.messages import decode_messages, well_formed
from barflow.streaming.jobs import create_if_missing, run_stream, upsert_batch_writer

MOVE = 0.05
KEY = ["category", "symbol", "trade_date"]
ALERT_SCHEMA = ("category string, symbol string, trade_date date, day_open double, alert_time timestamp, "
                "price double, move double")
_BAR = "at bigint, log_offset bigint, topic_part int, open double, close double"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _price(x: float | None) -> float | None:
    return x if x is not None and math.isfinite(x) and x > 0 else None


def first_move(bars: list[tuple], move: float = MOVE) -> tuple[tuple | None, list[tuple]]:
    """The alert among a day's bars, and those of them that later records may still need.

    Bars are (time in microseconds, offset, partition, open, close) in any
    order. The alert is (day's open, time, close, move).
    """
    alert, kept, day_open, high, low = None, [], None, -math.inf, math.inf
    for at, offset, part, opened, close in sorted(set(bars), key=lambda b: b[:3]):
        opened, close = _price(opened), _price(close)
        starts = day_open is None and opened is not None
        if starts:
            day_open = opened
        if day_open is not None and close is not None:
            moved = (close - day_open) / day_open
            if alert is None and abs(moved) >= move:
                alert = (day_open, at, close, moved)
        extreme = close is not None and (day_open is None or close > high or close < low)
        if extreme and day_open is not None:
            high, low = max(high, close), min(low, close)
        if starts or extreme:
            kept.append((at, offset, part, opened if starts else None, close))
    return alert, kept


class PriceAlerts(StatefulProcessor):
    """Keeps a day's bars of one symbol and reports its alert whenever that changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.bars = handle.getListState("bars", _BAR)
        self.alert = handle.getValueState("alert", "day_open double, at bigint, price double, move double")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        bars = [tuple(b) for b in self.bars.get()]
        for part in rows:
            columns = (part[c].tolist() for c in ("at", "log_offset", "topic_part", "open", "close"))
            # pandas holds a missing price as NaN; neither is a price.
            bars += [(*place, _price(opened), _price(close)) for *place, opened, close in zip(*columns)]
        alert, kept = first_move(bars)
        self.bars.put(kept) if kept else self.bars.clear()
        before = tuple(self.alert.get()) if self.alert.exists() else None
        if alert == before or (alert is None and before == (None,) * 4):
            return
        self.alert.update(alert or (None,) * 4)
        day_open, at, price, move = alert or (None,) * 4
        time = None if at is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=at)
        yield pd.DataFrame({**{name: [value] for name, value in zip(KEY, key)}, "day_open": pd.array([day_open], "Float64"),
                            "alert_time": pd.Series([time], dtype="datetime64[us]"),
                            "price": pd.array([price], "Float64"), "move": pd.array([move], "Float64")})

    def close(self) -> None:
        pass


def run_price_alerts(messages: DataFrame, out_path: str, checkpoint: str, every: str | None = None):
    """Keep the table of alerts at ``out_path`` up to date with the message stream."""
    spark = messages.sparkSession
    create_if_missing(spark, out_path, ALERT_SCHEMA, "trade_date")
    bars = well_formed(decode_messages(messages)).select(
        F.col("topic").alias("category"), "symbol", utc_day("timestamp").alias("trade_date"),
        F.unix_micros("timestamp").alias("at"), "log_offset", "topic_part", "open", "close")
    alerts = bars.groupBy(*KEY).transformWithStateInPandas(PriceAlerts(), ALERT_SCHEMA, "Update", "None")
    writer = alerts.writeStream.outputMode("update").foreachBatch(
        upsert_batch_writer(out_path, KEY, "trade_date", ALERT_SCHEMA))
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)  # the only store that keeps lists
    try:
        return run_stream(writer, checkpoint, spark, every)
    finally:
        spark.conf.set(_PROVIDER, before)


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Alerts that stand, one per category, symbol and day."""
    return (spark.read.schema(ALERT_SCHEMA).parquet(path).where("alert_time IS NOT NULL")
            .select(*KEY, "day_open", "alert_time", "price", "move"))
