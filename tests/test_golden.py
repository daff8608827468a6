"""Hand-built cases: repeats, NULLs, ties, weekends, midnight, daylight saving."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow.functions.time import us_market_open
from barflow.operators.candles import daily_candles
from barflow.plans import jobs
from barflow.schemas import HISTORY_SCHEMA
from barflow.sinks import stores
from tests.helpers import assert_same_rows, rows_of_spark

T = dt.datetime

# Made-up bars for the test: seq, ts, symbol, category, open, high, low, close, volume.
BARS = [
    (1, T(2024, 1, 5, 14, 31), "AAA", "stocks", 101, 104, 100, 103, 20),
    (2, T(2024, 1, 5, 14, 30), "AAA", "stocks", 100, 102, 99, 101, 10),
    (3, T(2024, 1, 5, 20, 59), "AAA", "stocks", 103, 111, 103, 110, 30),
    (4, T(2024, 1, 5, 20, 59), "AAA", "stocks", 103, 111, 103, 110, 30),
    (5, T(2024, 1, 5, 14, 30), "BBB", "stocks", None, 51, 49, 50, 5),
    (6, T(2024, 1, 5, 14, 31), "BBB", "stocks", 50, 52, 48, 51, None),
    (7, T(2024, 1, 5, 14, 30), "CCC", "stocks", 0, 1, 0, 1, 1),
    (8, T(2024, 1, 5, 14, 30), "DDD", "stocks", 20, 20, 18, 19, 2),
    (9, T(2024, 1, 5, 14, 30), "DDD", "stocks", 20, 20, 15, 15, 4),
    (10, T(2024, 1, 6, 15, 0), "AAA", "stocks", 110, 121, 110, 121, 7),
    (11, T(2024, 1, 6, 23, 59), "XXX-USD", "crypto_currency", 8, 10, 8, 10, 1),
    (12, T(2024, 1, 7, 0, 0), "XXX-USD", "crypto_currency", 10, 10, 5, 5, 1),
    (13, T(2024, 1, 5, 14, 30), "EEE", "stocks", 40, 44, 40, 44, 1),
    (14, T(2024, 1, 5, 14, 31), "EEE", "etfs", 44, 60, 44, 60, 1),
]


def history(spark, rows=BARS):
    data = [(ts, sym, *(None if x is None else float(x) for x in (o, h, l, c, v)), cat, seq)
            for seq, ts, sym, cat, o, h, l, c, v in rows]
    return spark.createDataFrame(data, HISTORY_SCHEMA)


def test_candles(spark):
    session = history(spark).where(F.col("category") != "crypto_currency")
    got = sorted(tuple(r) for r in daily_candles(session).collect())
    D = dt.date
    assert got == [
        ("AAA", D(2024, 1, 5), 99.0, 111.0, 100.0, 110.0, 90.0),
        ("AAA", D(2024, 1, 6), 110.0, 121.0, 110.0, 121.0, 7.0),
        ("BBB", D(2024, 1, 5), 48.0, 52.0, None, 51.0, 5.0),
        ("CCC", D(2024, 1, 5), 0.0, 1.0, 0.0, 1.0, 1.0),
        ("DDD", D(2024, 1, 5), 15.0, 20.0, 20.0, 15.0, 6.0),
        ("EEE", D(2024, 1, 5), 40.0, 60.0, 40.0, 60.0, 2.0),
    ]


CLOSES = [110, 108, 106, 104, 102, 102, 100, 99, 98, 97, 96, 95, 94]


def _ties(spark, closes, seq0=0, minute=0):
    rows = [(seq0 + i + 1, T(2024, 1, 5, 15, minute), f"R{i + 1:02d}", "stocks",
             100, 200, 1, c, 1) for i, c in enumerate(closes)]
    return history(spark, rows)


@pytest.mark.parametrize("ts,passes", [
    (T(2024, 3, 8, 14, 29, 59), False), (T(2024, 3, 8, 14, 30), True),
    (T(2024, 3, 8, 20, 59, 59), True), (T(2024, 3, 8, 21, 0), False),
    (T(2024, 3, 9, 15, 0), False), (T(2024, 3, 11, 13, 30), True),
    (T(2024, 3, 11, 20, 0), False), (T(2024, 7, 4, 15, 0), True),
])
def test_market_hours_across_daylight_saving(spark, ts, passes):
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(us_market_open("t")).first()[0] is passes


def test_export_and_retention_slices(spark):
    hot = history(spark).withColumn("batch_id", F.lit(1).cast("long")).withColumn(
        "landed_at", F.col("timestamp"))
    path = stores.stage_table(spark, history(spark).where("false"), "hist")
    stores.export_day(spark, hot, path, dt.date(2024, 1, 6), ("stocks", "etfs"))
    assert sorted(r.seq for r in stores.read_history(spark, path).collect()) == [10]
    cpath = stores.stage_table(spark, history(spark).where("false"), "crypto")
    stores.export_day(spark, hot, cpath, dt.date(2024, 1, 6), ("crypto_currency",))
    assert sorted(r.seq for r in stores.read_history(spark, cpath).collect()) == [11]
    # Exporting an empty slice writes nothing and keeps the day.
    stores.export_day(spark, hot, path, dt.date(2024, 2, 1), ("stocks",))
    assert sorted(r.seq for r in stores.read_history(spark, path).collect()) == [10]
    hot_cols = hot.select("seq", "timestamp", "symbol", "open", "high", "low", "close",
                          "volume", "category", "batch_id", "landed_at")
    hpath = stores.stage_table(spark, hot_cols, "hot")
    stores.expire_hot_rows(spark, hpath, T(2024, 1, 7, 15, 0))
    assert sorted(r.seq for r in stores.read_hot(spark, hpath).collect()) == [11, 12]
    stores.expire_hot_rows(spark, hpath, T(2024, 1, 7, 15, 0))
    assert sorted(r.seq for r in stores.read_hot(spark, hpath).collect()) == [11, 12]


def test_export_leaves_a_fuller_day_alone(spark):
    hot, day = history(spark), dt.date(2024, 1, 5)
    path = stores.stage_table(spark, hot.where("false"), "hist")
    assert stores.export_day(spark, hot, path, day, ("stocks",), keep_fuller=True)
    full = sorted(r.seq for r in stores.read_history(spark, path).collect())
    trimmed = hot.where("seq > 4")
    assert not stores.export_day(spark, trimmed, path, day, ("stocks",), keep_fuller=True)
    assert sorted(r.seq for r in stores.read_history(spark, path).collect()) == full
    assert stores.export_day(spark, hot, path, day, ("stocks",), keep_fuller=True)
    assert sorted(r.seq for r in stores.read_history(spark, path).collect()) == full


def test_added_export_stores_the_day_again(spark):
    hot = history(spark)
    path = stores.stage_table(spark, hot.where("false"), "hist")
    for _ in range(2):
        assert stores.export_day(spark, hot, path, dt.date(2024, 1, 6), ("stocks",), add=True)
    assert [r.seq for r in stores.read_history(spark, path).collect()] == [10, 10]


def test_export_twice_equals_once(spark, sf001):
    a = rows_of_spark(jobs.export_session_day(spark, sf001))
    hot = spark.read.parquet(f"{sf001}/landed_bars.parquet")
    path = jobs._stage_history(spark, sf001, "session_history")
    day = jobs._as_of(hot, None)
    for _ in range(2):
        stores.export_day(spark, hot, path, day, ("stocks", "etfs", "currencies", "indices"))
    assert_same_rows(rows_of_spark(stores.read_history(spark, path)), a, rel=0.0)


def test_compaction_sorts_each_closed_day(spark, sf001):
    hot = spark.read.parquet(f"{sf001}/landed_bars.parquet")
    path = stores.stage_table(spark, hot, "hot")
    from barflow.plans.common import latest_day
    last = latest_day(hot)
    stores.compact_days(spark, path, last)
    files = set(spark.read.parquet(path).inputFiles())
    stores.compact_days(spark, path, last)  # nothing left to do
    assert set(spark.read.parquet(path).inputFiles()) == files
    files = spark.read.parquet(path).withColumn("_f", F.input_file_name())
    for f in [r[0] for r in files.where(F.col("bar_day") < F.lit(last)).select("_f").distinct().collect()]:
        keys = [(r.symbol, r.timestamp) for r in spark.read.parquet(f).select("symbol", "timestamp").collect()]
        assert keys == sorted(keys)


def test_jobs_on_an_empty_hot_table(spark, tmp_path, sf001):
    """With nothing in the hot table, exports write nothing and succeed."""
    import shutil
    from barflow.schemas import HOT_SCHEMA
    for name in ("session_history", "crypto_history", "candle_board", "mover_board", "listings"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.createDataFrame([], HOT_SCHEMA).write.parquet(str(tmp_path / "landed_bars.parquet"))
    hist = spark.read.parquet(f"{sf001}/session_history.parquet")
    out = jobs.export_session_day(spark, str(tmp_path))
    assert_same_rows(rows_of_spark(out), rows_of_spark(hist), rel=0.0)
    assert jobs.hot_table_retention(spark, str(tmp_path)).count() == 0
