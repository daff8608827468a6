"""Pairwise statistics, components and models on built inputs."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from barflow.operators import graph, pairs
from barflow.operators.daily import daily_bars, with_previous
from barflow.operators.universe import distinct_listings
from barflow.plans import research_sql
from tests.helpers import assert_same_rows, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("block_size", [1, 4, 7])
def test_blocked_correlation_equals_self_join(spark, sf001, block_size):
    h = (spark.read.parquet(f"{sf001}/session_history.parquet")
         .unionByName(spark.read.parquet(f"{sf001}/crypto_history.parquet")))
    p = distinct_listings(spark.read.parquet(f"{sf001}/listings.parquet"))
    listed = pairs.listed_returns(with_previous(daily_bars(h)), p)
    got = rows_of_spark(pairs.correlation_pairs(listed, p, block_size=block_size))
    want = rows_of_sql(duck(sf001), research_sql.RETURN_CORRELATION_PAIRS_SQL)
    assert_same_rows(got, want, rel=1e-7)


def test_constant_series_gives_null_correlation(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    rows = ([("c", "A", d, 0.01) for d in days] +
            [("c", "B", d, 0.01 * (i % 3)) for i, d in enumerate(days)] +
            [("c", "C", d, 0.02 * (i % 4)) for i, d in enumerate(days)])
    listed = spark.createDataFrame(rows, "category string, symbol string, trade_date date, r double")
    p = listed.select("symbol", "category").distinct()
    got = {(r.symbol_a, r.symbol_b): r.correlation
           for r in pairs.correlation_pairs(listed, p, block_size=2).collect()}
    assert got[("A", "B")] is None and got[("A", "C")] is None
    b = np.array([0.01 * (i % 3) for i in range(12)])
    c = np.array([0.02 * (i % 4) for i in range(12)])
    assert math.isclose(got[("B", "C")], float(np.corrcoef(b, c)[0, 1]), rel_tol=1e-9,
                        abs_tol=1e-12)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: min(members) for members in comps.values() for x in members}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"S{i:03d}" for i in range(60)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(45)]
    edges = [(a, b) for a, b in edges if a != b]
    # A long chain checks that labels travel the whole diameter.
    edges += [(f"C{i:02d}", f"C{i + 1:02d}") for i in range(15)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.label for r in graph.connected_components(df).collect()}
    assert got == _union_find(edges)


def _planted_daily(spark, n_days=60):
    """Made-up daily bars: tomorrow closes up exactly when today closed up."""
    rnd = random.Random(5)
    rows = []
    for s in range(8):
        price = 100.0
        up = rnd.random() < 0.5
        for d in range(n_days):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=d)
            o = price
            c = o * (1.01 + rnd.random() * 0.01 if up else 0.99 - rnd.random() * 0.01)
            rows.append((f"P{s}", day, o, c, max(o, c) * 1.01, min(o, c) * 0.99, 1000.0 + d))
            price = c
            up = c > o if rnd.random() < 0.95 else not (c > o)
    return spark.createDataFrame(rows, "symbol string, trade_date date, day_open double, "
                                       "day_close double, day_high double, day_low double, "
                                       "day_volume double")
