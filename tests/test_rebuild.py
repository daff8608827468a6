"""Tables rebuilt from the topic log against plain Python, and releases that replace each other whole."""

import math
import os

import pytest

from barflow.plans.rebuild import rebuild_from_topic_log, rebuild_tables
from barflow.sinks.releases import publish_release, read_release
from barflow.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of_spark
from tests.test_codec import py_decode


def decoded(log):
    """Well-formed bars by their place in the log, each once."""
    records = {(r.topic, r.topic_part, r.log_offset): py_decode(bytes(r.value) if r.value is not None else None)
               for r in log.collect()}
    return {k: bar for k, (bar, reason) in records.items() if reason is None}, sum(r is not None for _, r in records.values())


def plain_movers(bars):
    days = {}
    for (topic, part, offset), bar in bars.items():
        t = bar["timestamp"]
        days.setdefault((topic == "crypto_currency", bar["symbol"], t.date()), []).append(((t, offset, part, topic), bar))
    ranked = {}
    for (crypto, symbol, day), rows in days.items():
        rows.sort(key=lambda r: r[0])
        a, b = rows[0][1]["open"], rows[-1][1]["close"]
        if a is None or b is None or not (math.isfinite(a) and math.isfinite(b) and a > 0):
            continue
        for category in {k[3] for k, _ in rows}:
            if crypto or day.weekday() < 5:
                ranked.setdefault((category, day), []).append((symbol, a, b, (b - a) / a))
    out = []
    for (category, day), rows in ranked.items():
        for symbol, a, b, r in rows:
            gain, loss = 1 + sum(x[3] > r for x in rows), 1 + sum(x[3] < r for x in rows)
            if min(gain, loss) <= 5:
                out.append((symbol, category, day, a, b, r, gain, loss))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rebuilt_movers_equal_plain_python(spark, scale):
    tables = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    bars, _ = decoded(read_table(spark, tables, "quote_messages"))
    want = spark.createDataFrame(plain_movers(bars), "a string, b string, c date, d double, e double, f double, g long, h long")
    assert_same_rows(rows_of_spark(rebuild_from_topic_log(spark, tables)), rows_of_spark(want))


def test_a_second_rebuild_changes_nothing(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "quote_messages")
    bars, rejects = decoded(log)
    names = ["session_history", "crypto_history", "candles", "top_movers", "crypto_top_movers", "rejects"]
    runs = []
    for rows in (log, log.unionByName(log).repartition(3)):
        rebuild_tables(spark, rows, scratch)
        runs.append([rows_of_spark(read_release(spark, scratch, n)) for n in names])
    assert repr(runs[0]) == repr(runs[1])
    assert len(runs[0][0]) + len(runs[0][1]) == len(bars) and len(runs[0][5]) == rejects


def test_a_failed_release_shows_nothing(spark, scratch):
    def tables(n, second=None):
        return {"a": (spark.range(n), None, None), "b": (second or spark.range(n), None, None)}

    with pytest.raises(ValueError):
        read_release(spark, scratch, "a")
    publish_release(spark, scratch, tables(2))
    with pytest.raises(Exception):
        publish_release(spark, scratch, tables(3, spark.range(3).selectExpr("raise_error('made for the test') AS id")))
    assert read_release(spark, scratch, "a").count() == 2
    publish_release(spark, scratch, tables(4))
    assert read_release(spark, scratch, "a").count() == read_release(spark, scratch, "b").count() == 4
