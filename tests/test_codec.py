"""Message codec: decoding against a Python decoder, encoding round trips."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from barflow.functions.codec import decode_fields, value_text
from barflow.plans import feed
from tests.helpers import assert_same_rows

FIELDS = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?$")


def py_decode(raw):
    """Reference decoding with Python's json module, field by field."""
    none = {f: None for f in FIELDS}
    if raw is None:
        return none, "no_value"
    if len(raw) == 0:
        return none, "no_value"
    text = raw.decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return none, "bad_json"
    if not isinstance(obj, dict):
        return none, "bad_json"
    out = dict(none)
    s = obj.get("symbol")
    out["symbol"] = s if isinstance(s, str) else None
    t = obj.get("timestamp")
    if isinstance(t, str) and ISO.match(t):
        try:
            v = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
        except ValueError:
            v = None
        if v is not None and v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out["timestamp"] = v
    for m in FIELDS[2:]:
        x = obj.get(m)
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            out[m] = float(x)
    reason = None
    if out["symbol"] is None:
        reason = "no_symbol"
    elif out["timestamp"] is None:
        reason = "no_timestamp"
    return out, reason


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and math.isnan(v):
        return (1, "")
    return (2, str(v))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python_decoder(spark, scale):
    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    t = pq.read_table(f"{tables}/quote_messages.parquet").to_pylist()
    want = []
    for r in t:
        d, _ = py_decode(r["value"])
        want.append((r["topic"], r["topic_part"], r["log_offset"], *[d[f] for f in FIELDS]))
    got = [tuple(r) for r in feed.decode_bar_messages(spark, tables).collect()]
    want.sort(key=lambda row: tuple(_key(v) for v in row))
    got.sort(key=lambda row: tuple(_key(v) for v in row))
    assert_same_rows(got, want, rel=0.0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_python_reasons(spark, scale):
    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    t = pq.read_table(f"{tables}/quote_messages.parquet").to_pylist()
    want = sorted((r["topic"], r["topic_part"], r["log_offset"], reason)
                  for r in t for _, reason in [py_decode(r["value"])] if reason)
    got = sorted((r.topic, r.topic_part, r.log_offset, r.reason)
                 for r in feed.quarantine_bad_messages(spark, tables).collect())
    assert got == want


def test_fixture_messages(spark):
    # Made-up message texts covering number types, NaN, junk and missing fields.
    vals = [
        '{"symbol":"A","timestamp":"2025-05-05 09:30:00-04:00","open":187.33,"volume":16777217.0}',
        '{"symbol":"A","timestamp":"2025-05-05 13:30:00+00:00","open":NaN,"volume":5}',
        '{"symbol":"A","timestamp":"junk","open":1.0}',
        '{"symbol":"A","open":"abc","volume":2}',
        '{"symbol":"A","open":"1.5","x":1}',
        '{"symbol":"A","high":"NaN","low":Infinity}',
        'not json', '{"symbol":"A","open":1', '{}', '', None, '[]', 'null',
    ]
    df = spark.createDataFrame([(v.encode() if v is not None else None,) for v in vals],
                               "value binary")
    rows = df.select(*decode_fields(value_text("value"))).collect()
    assert rows[0].symbol == "A" and rows[0].timestamp == dt.datetime(2025, 5, 5, 13, 30)
    assert rows[0].open == 187.33 and rows[0].volume == 16777217.0
    assert math.isnan(rows[1].open) and rows[1].volume == 5.0
    assert rows[2].timestamp is None and rows[2].open == 1.0
    assert rows[3].open is None and rows[3].volume == 2.0
    assert rows[4].open is None and rows[4].symbol == "A"
    assert rows[5].high is None and rows[5].low == float("inf")
    for r in rows[6:]:
        assert all(getattr(r, f) is None for f in FIELDS)


def test_only_one_whole_object_decodes(spark):
    # Made-up message texts: trailing text, several values, other quotes, inner objects.
    good = '{"symbol":"A","timestamp":"2026-03-06 15:20:00+00:00","open":1.5}'
    broken = [good + " xyz", good + good, good + "," + good, good.replace('"', "'"), "[" + good + "]"]
    nested = ['{"meta":{"symbol":"x"},"symbol":7,"open":2}', '{"meta":{"open":NaN},"symbol":"B","open":"NaN"}',
              '{"meta":{"open":"NaN"},"symbol":"C","open":NaN}', '{"note":"a { b","symbol":"D","open":3}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate([good, *broken, *nested])], "i int, v string")
    rows = df.select("i", *decode_fields("v")).orderBy("i").collect()
    assert (rows[0].symbol, rows[0].open) == ("A", 1.5)
    for r in rows[1:6]:
        assert all(getattr(r, f) is None for f in FIELDS)
    assert (rows[6].symbol, rows[6].open) == (None, 2.0)
    assert (rows[7].symbol, rows[7].open) == ("B", None)
    assert rows[8].symbol == "C" and math.isnan(rows[8].open)
    assert (rows[9].symbol, rows[9].open) == ("D", 3.0)
