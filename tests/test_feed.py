"""Feed queries against plain-Python computations over the same rows."""

import datetime as dt
import json
import math
import os
import tempfile
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barflow.plans import feed
from barflow.schemas import MESSAGE_SCHEMA
from barflow.streaming import jobs
from tests.helpers import assert_same_rows, rows_of_spark
from tests.test_codec import py_decode

NY = ZoneInfo("America/New_York")


def _utc(t):
    return t if t.tzinfo is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lag_report_equals_python(spark, scale):
    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    seen, groups = set(), {}
    for r in pq.read_table(f"{tables}/quote_messages.parquet").to_pylist():
        key = (r["topic"], r["topic_part"], r["log_offset"])
        d, _ = py_decode(r["value"])
        if key in seen or d["timestamp"] is None:
            continue
        seen.add(key)
        lag = (_utc(r["broker_ts"]) - d["timestamp"]).total_seconds()
        groups.setdefault((r["topic"], d["timestamp"].date()), []).append(lag)
    want = sorted((t, day, len(v), sum(v) / len(v), max(v), sum(1 for x in v if x > 600))
                  for (t, day), v in groups.items())
    got = sorted(tuple(r) for r in feed.message_lag_report(spark, tables).collect())
    assert_same_rows(got, want, rel=1e-9)


def _market_open(t):
    local = t.replace(tzinfo=dt.timezone.utc).astimezone(NY)
    minute = local.hour * 60 + local.minute
    return local.weekday() < 5 and 570 <= minute < 960


def _real(x):
    return x is not None and not math.isnan(x)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_equals_python(spark, scale):
    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    pairs = {(r["symbol"], r["category"])
             for r in pq.read_table(f"{tables}/listings.parquet").to_pylist()}
    by_sym = {}
    for s, c in pairs:
        by_sym.setdefault(s, []).append(c)
    best = {}
    for r in pq.read_table(f"{tables}/vendor_minutes.parquet").to_pylist():
        fetched = _utc(r["fetched_at"])
        for cat in by_sym.get(r["symbol"], []):
            if cat != "crypto_currency" and not _market_open(fetched):
                continue
            k = (r["symbol"], cat, fetched.replace(second=0, microsecond=0))
            rank = (_utc(r["Datetime"]), fetched,
                    *[(1, r[c]) if _real(r[c]) else (0, 0.0)
                      for c in ("Close", "Volume", "Open", "High", "Low")])
            if k not in best or rank > best[k][0]:
                best[k] = (rank, r)
    want = [(cat, sym, _utc(r["Datetime"]), r["Open"], r["High"], r["Low"], r["Close"],
             r["Volume"]) for (sym, cat, _), (_, r) in best.items()]
    got = []
    for m in feed.publish_bar_messages(spark, tables).collect():
        v = json.loads(bytes(m.value).decode())
        t = dt.datetime.fromisoformat(v["timestamp"]).astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert bytes(m.key).decode() == v["symbol"]
        got.append((m.topic, v["symbol"], t, v["open"], v["high"], v["low"], v["close"], v["volume"]))
    got.sort(key=lambda x: tuple(str(y) for y in x))
    want.sort(key=lambda x: tuple(str(y) for y in x))
    assert_same_rows(got, want, rel=0.0)


def test_late_bars_are_dropped_behind_the_watermark(spark):
    src = tempfile.mkdtemp(prefix="barflow-src-")
    work = tempfile.mkdtemp(prefix="barflow-run-")

    def msg(offset, ts_text, broker):
        # Made-up bar messages: one on time, then one far behind the watermark.
        body = json.dumps({"symbol": "AAA", "timestamp": ts_text, "open": 1.0, "high": 1.0,
                           "low": 1.0, "close": 1.0, "volume": 1.0}).encode()
        return {"topic": "stocks", "topic_part": 0, "log_offset": offset, "key": b"AAA",
                "value": body, "broker_ts": broker}

    schema = pa.schema([("topic", pa.string()), ("topic_part", pa.int32()),
                        ("log_offset", pa.int64()), ("key", pa.binary()),
                        ("value", pa.binary()), ("broker_ts", pa.timestamp("us", tz="UTC"))])
    b = dt.datetime(2026, 3, 6, 16, 0, tzinfo=dt.timezone.utc)
    pq.write_table(pa.Table.from_pylist([msg(1, "2026-03-06 15:00:00+00:00", b)], schema),
                   f"{src}/part-000.parquet")
    stream = lambda: (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1)
                      .parquet(src))
    jobs.ingest_late_filtered(stream(), f"{work}/hot", f"{work}/rej", f"{work}/ck")
    pq.write_table(pa.Table.from_pylist([msg(2, "2026-03-06 14:00:00+00:00", b),
                                         msg(3, "2026-03-06 14:55:00+00:00", b)], schema),
                   f"{src}/part-001.parquet")
    jobs.ingest_late_filtered(stream(), f"{work}/hot", f"{work}/rej", f"{work}/ck")
    seqs = sorted(r.seq for r in spark.read.parquet(f"{work}/hot").collect())
    # The watermark after the first bar is 14:50: the 14:00 bar is dropped.
    assert seqs == [1, 3]
