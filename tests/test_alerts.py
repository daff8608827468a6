"""Price alerts: any order and any cut into micro-batches gives the same ones."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F
from barflow.schemas import MESSAGE_SCHEMA
from barflow.sources.tables import read_table
from barflow.streaming.alerts import current_alerts, first_move, run_price_alerts
from tests.helpers import assert_same_rows, rows_of_spark
from tests.test_rebuild import decoded


def plain_alert(bars):
    """Alert of one day's (time, offset, partition, open, close) rows, from all of them."""
    def real(x):
        return x is not None and math.isfinite(x) and x > 0

    day_open = None
    for at, _, _, opened, close in sorted(bars, key=lambda b: b[:3]):
        day_open = opened if day_open is None and real(opened) else day_open
        if day_open is not None and real(close) and abs((close - day_open) / day_open) >= 0.05:
            return day_open, at, close, (close - day_open) / day_open
    return None


def plain(log):
    days = {}
    for (topic, part, offset), bar in decoded(log)[0].items():
        t = bar["timestamp"]
        days.setdefault((topic, bar["symbol"], t.date()), []).append((t, offset, part, bar["open"], bar["close"]))
    found = {key: plain_alert(bars) for key, bars in days.items()}
    return [(*key, *alert) for key, alert in found.items() if alert]


@pytest.mark.parametrize("seed", range(30))
def test_bars_that_are_let_go_never_matter(seed):
    rng = random.Random(seed)
    bars = [(rng.randrange(40), k, 0, rng.choice([None, 0.0, 100.0, 104.0]), rng.choice([None, 95.0, 99.0, 103.0, 105.0, 109.2, 111.0]))
            for k in range(60)]
    kept, seen = [], []
    while bars:
        batch, bars = bars[:7], bars[7:]
        seen += batch
        alert, kept = first_move(kept + batch + rng.sample(seen, 2))  # two come again
        assert alert == plain_alert(seen)
    assert len(kept) < len(seen)


def test_any_order_across_restarts(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "quote_messages")
    want = plain(log)
    for part in (2, 0, 1):  # parts of each day, whatever their time
        rows = log.where(F.pmod(F.xxhash64("log_offset"), F.lit(3)) == part)
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/log")
        run_price_alerts(stream, f"{scratch}/alerts", f"{scratch}/progress")
    got = rows_of_spark(current_alerts(spark, f"{scratch}/alerts"))
    assert_same_rows(got, sorted(want, key=lambda r: tuple((2, str(v)) for v in r)))
