"""Sketch-based queries within their stated error of exact answers."""

import datetime as dt
import math
import os

import duckdb
import pytest

from barflow.plans import feed
from tests.helpers import duck

SCALES = ["sf0.01", "odd"]


def _dir(scale):
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_symbols(spark, scale):
    exact = {(t, d): (n, m) for t, d, n, m in duck(_dir(scale)).execute("""
        SELECT topic, CAST(timezone('UTC', broker_ts) AS DATE), count(DISTINCT key), count(*)
        FROM quote_messages WHERE key IS NOT NULL GROUP BY 1, 2""").fetchall()}
    got = {(r.topic, r.broker_day): (r.approx_symbols, r.messages)
           for r in feed.approx_distinct_symbols(spark, _dir(scale)).collect()}
    assert got.keys() == exact.keys()
    for k, (n, m) in exact.items():
        a, msgs = got[k]
        assert msgs == m
        if n < 20:
            assert a == n
        else:
            assert abs(a - n) <= 0.05 * n


def _rank_ok(values, q, got):
    n = len(values)
    s = sorted(values)
    lo, hi = (q - 0.01) * n, (q + 0.01) * n + 1
    return any(v == got and lo <= i + 1 <= hi for i, v in enumerate(s))


@pytest.mark.parametrize("scale", SCALES)
def test_volume_percentiles(spark, scale):
    con = duck(_dir(scale))
    rows = con.execute("""SELECT category, volume FROM landed_bars
                          WHERE volume IS NOT NULL""").fetchall()
    by = {}
    for c, v in rows:
        if not math.isnan(v):
            by.setdefault(c, []).append(v)
    got = {r.category: r for r in feed.approx_volume_percentiles(spark, _dir(scale)).collect()}
    assert set(got) == set(by)
    for c, vals in by.items():
        r = got[c]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, q, v)


@pytest.mark.parametrize("scale", SCALES)
def test_lag_quantiles_ranks(spark, scale):
    msgs = spark.read.parquet(f"{_dir(scale)}/quote_messages.parquet")
    from barflow.functions.codec import decode_fields, value_text
    rows = msgs.select("topic", "broker_ts", *decode_fields(value_text("value"))) \
        .where("timestamp IS NOT NULL").collect()
    lags = {}
    for r in rows:
        lags.setdefault(r.topic, []).append((r.broker_ts - r.timestamp).total_seconds())
    for r in feed.approx_lag_quantiles(spark, _dir(scale)).collect():
        vals = lags[r.topic]
        assert r.n == len(vals)
        for q, v in ((0.5, r.lag_p50), (0.95, r.lag_p95), (0.99, r.lag_p99)):
            assert _rank_ok(vals, q, v)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, scale):
    con = duck(_dir(scale))
    counts = dict(con.execute("""SELECT CAST(key AS VARCHAR), count(*) FROM quote_messages
                                 WHERE key IS NOT NULL GROUP BY 1""").fetchall())
    n = sum(counts.values())
    got = {r.symbol: r for r in feed.heavy_hitter_symbols(spark, _dir(scale)).collect()}
    for s, c in counts.items():
        if c >= 0.011 * n:
            assert s in got
        if c < 0.009 * n:
            assert s not in got
    for s, r in got.items():
        assert abs(r.approx_messages - counts[s]) <= 0.001 * n
        assert math.isclose(r.share, r.approx_messages / n)


@pytest.mark.parametrize("scale", SCALES)
def test_stratified_sample(spark, scale):
    bars = spark.read.parquet(f"{_dir(scale)}/landed_bars.parquet")
    sizes = {r.category: r["count"] for r in bars.groupBy("category").count().collect()}
    s1 = feed.stratified_bar_sample(spark, _dir(scale), 0.01, 5)
    s2 = feed.stratified_bar_sample(spark, _dir(scale), 0.01, 5)
    got = {r.category: r["count"] for r in s1.groupBy("category").count().collect()}
    for c, n in sizes.items():
        k = got.get(c, 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01) + 2
    a = sorted(map(str, s1.collect()))
    b = sorted(map(str, s2.collect()))
    assert a == b
    # Every sampled row is an input row.
    assert s1.exceptAll(bars).count() == 0
