"""Repairs of stored tables: what they refuse, and that a second run writes nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from barflow.plans.upkeep import backfill_in_place
from barflow.schemas import CANDLE_SCHEMA, HISTORY_SCHEMA, HOT_SCHEMA, MOVER_SCHEMA
from barflow.sinks import repair, stores
from barflow.sinks.tables import write_full

STOCKS = ["stocks"]


def at(day, minute=0):
    return dt.datetime(2026, 3, day, 15, minute)


def hot_bars(spark, rows):
    """Hot table from (day, seq, close)."""
    return spark.createDataFrame([(seq, at(day, seq % 60), "A", close, close, close, close, 1.0, "stocks", 0, None)
                                  for day, seq, close in rows], HOT_SCHEMA)


def history(spark, rows):
    bars = spark.createDataFrame([(at(day, seq % 60), "A", close, close, close, close, 1.0, "stocks", seq)
                                  for day, seq, close in rows], HISTORY_SCHEMA)
    return stores.stage_table(spark, bars, "built_history")


def files(path):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet"))


def stored(spark, path):
    return sorted((r.timestamp.day, r.seq, r.close) for r in stores.read_history(spark, path).collect())


def test_catch_up_refuses_trimmed_days_and_writes_once(spark):
    path = history(spark, [(2, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (5, 9, 1.0)])
    hot = hot_bars(spark, [(2, 2, 7.0), (3, 3, 2.0), (3, 4, 2.0), (3, 4, 2.0), (4, 5, 1.0)])
    refused = repair.catch_up_days(spark, hot, path, STOCKS)
    assert [tuple(r) for r in refused.collect()] == [(dt.date(2026, 3, 2), 1)]
    want = [(2, 1, 1.0), (2, 2, 1.0), (3, 3, 2.0), (3, 4, 2.0), (3, 4, 2.0), (4, 5, 1.0), (5, 9, 1.0)]
    assert stored(spark, path) == want
    before = files(path)
    repair.catch_up_days(spark, hot, path, STOCKS)
    assert files(path) == before


def test_backfill_refreshes_only_days_with_late_bars(spark):
    path = history(spark, [(2, 1, 1.0), (3, 3, 1.0)])
    candles, board = (stores.stage_table(spark, spark.createDataFrame(rows, schema), "built_mart", day, None)
                      for rows, schema, day in (
                          ([("A", dt.date(2026, 3, d), 9.0, 9.0, 9.0, 9.0, 9.0) for d in (2, 3)], CANDLE_SCHEMA, "trade_date"),
                          ([("Z", "stocks", dt.date(2026, 3, d), 1.0, 1.0, 0.0, 1, 1) for d in (2, 3)], MOVER_SCHEMA, "trade_day")))
    hot = hot_bars(spark, [(2, 1, 5.0), (3, 4, 3.0), (3, 4, 3.0), (4, 5, 1.0)])
    backfill_in_place(spark, hot, "session_history", path, board, candles)
    assert stored(spark, path) == [(2, 1, 1.0), (3, 3, 1.0), (3, 4, 3.0)]
    closes = {r.trade_date.day: r.day_close for r in spark.read.schema(CANDLE_SCHEMA).parquet(candles).collect()}
    assert closes == {2: 9.0, 3: 3.0}
    movers = {r.trade_day.day: (r.symbol, r.return_pct) for r in spark.read.schema(MOVER_SCHEMA).parquet(board).collect()}
    assert movers == {2: ("Z", 0.0), 3: ("A", 2.0)}
    before = files(path) + files(candles) + files(board)
    backfill_in_place(spark, hot, "session_history", path, board, candles)
    assert files(path) + files(candles) + files(board) == before


def test_candle_repair_keeps_conflicts_apart(spark, scratch):
    nan = float("nan")
    rows = [("A", 2, 1.0), ("A", 2, 2.0), ("B", 2, nan), ("B", 2, nan), ("C", 2, 1.0), ("C", 2, None), ("C", 2, None), ("D", 3, 1.0), ("D", 3, 2.0)]
    table = spark.createDataFrame([(s, dt.date(2026, 3, d), v, v, v, v, v) for s, d, v in rows], CANDLE_SCHEMA)
    write_full(table, f"{scratch}/candles", "trade_date")
    fresh = spark.createDataFrame([("A", dt.date(2026, 3, 2), 5.0, 5.0, 5.0, 5.0, 5.0)], CANDLE_SCHEMA)

    def held(path):
        return sorted((r.symbol, str(r.day_low)) for r in spark.read.schema(CANDLE_SCHEMA).parquet(path).collect())

    for _ in range(2):
        repair.repair_candles(spark, fresh, f"{scratch}/candles", f"{scratch}/quarantine")
        assert held(f"{scratch}/candles") == [("A", "5.0"), ("B", "nan")]
        assert held(f"{scratch}/quarantine") == [("C", "1.0"), ("C", "None"), ("D", "1.0"), ("D", "2.0")]
        before = files(scratch) if _ == 0 else before
    assert files(scratch) == before


def test_digests_tell_a_null_from_its_neighbour(spark):
    days = [spark.createDataFrame([(1, *pair)], "d int, a int, b int") for pair in ((None, 5), (5, None))]
    assert repair.changed_days(*days, "d", ["a", "b"]) == [1]
    assert not repair.changed_days(days[0], days[0].select("*").where(F.lit(True)), "d", ["a", "b"])
