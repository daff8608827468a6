"""Drift of a stored mart: one built key for each way to agree or differ."""

import datetime as dt

from barflow.operators.drift import mart_drift

SCHEMA = "symbol string, day date, price double, rank long"
DAY, NEXT = dt.date(2026, 3, 5), dt.date(2026, 3, 6)
NAN, INF = float("nan"), float("inf")


def test_each_kind_of_difference(spark):
    fresh = [("same", 1.0, 1), ("rounded", 3.0, 1), ("nan", NAN, 1), ("null", None, 1), ("inf", INF, 1),
             ("moved", 1.0, 1), ("reranked", 1.0, 1), ("nan-now", NAN, 1), ("null-now", None, 1),
             ("inf-now", INF, 1), ("missing", 1.0, 1), ("twice", 1.0, 1), (None, 1.0, 1)]
    stored = [("same", 1.0, 1), ("rounded", 3.0 + 1e-12, 1), ("nan", NAN, 1), ("null", None, 1), ("inf", INF, 1),
              ("moved", 1.1, 1), ("reranked", 1.0, 2), ("nan-now", 1.0, 1), ("null-now", 1.0, 1),
              ("inf-now", 1.0, 1), ("twice", 1.0, 1), ("twice", 1.0, 1), ("twice", 2.0, 1), (None, 1.0, 1),
              ("surplus", 1.0, 1), ("surplus", 1.0, 1)]
    make = lambda rows, *more: spark.createDataFrame([(s, DAY, p, r) for s, p, r in rows] + list(more), SCHEMA)
    rows = mart_drift(make(fresh), make(stored, ("old", NEXT, 1.0, 1)), ["symbol", "day"], "day")
    got = {r.day: tuple(r)[1:] for r in rows.collect()}
    # fresh, stored, missing, surplus, changed (five keys and one copy), repeated
    assert got == {DAY: (13, 16, 1, 2, 6, 3), NEXT: (0, 1, 0, 1, 0, 0)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mart_drift(none, none, ["symbol", "day"], "day").count() == 0
