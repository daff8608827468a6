"""Properties over generated bars: equivalent forms, order, round trips, refresh."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from barflow.operators.candles import daily_candles
from barflow.schemas import HISTORY_SCHEMA
from tests.helpers import assert_same_rows, rows_of_spark

SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

T0 = dt.datetime(2024, 1, 1)
prices = st.one_of(st.none(), st.just(float("nan")), st.just(0.0),
                   st.floats(min_value=0.5, max_value=500, allow_nan=False))


@st.composite
def bar_rows(draw):
    n = draw(st.integers(min_value=1, max_value=40))
    rows = []
    for i in range(n):
        day = draw(st.integers(min_value=0, max_value=9))
        minute = draw(st.integers(min_value=0, max_value=3))
        ts = T0 + dt.timedelta(days=day, hours=15, minutes=minute)
        sym = draw(st.sampled_from(["A", "B", "C", "a", " A"]))
        cat = draw(st.sampled_from(["stocks", "etfs", "indices"]))
        seq = draw(st.integers(min_value=0, max_value=5))
        o, h, l, c, v = (draw(prices) for _ in range(5))
        rows.append((ts, sym, o, h, l, c, v, cat, seq))
        if draw(st.booleans()):
            rows.append(rows[-1])
    return rows


def _window_candles(df):
    """Candles written with window functions, as a second formulation."""
    d = df.withColumn("trade_date", F.to_date("timestamp"))
    w = Window.partitionBy("symbol", "trade_date")
    asc = w.orderBy("timestamp", "seq", F.col("open").isNull(), "open")
    desc = w.orderBy(F.desc("timestamp"), F.desc("seq"), F.col("close").isNull(), F.isnan("close"),
                     F.desc("close"))  # a number before NaN before NULL
    d = (d.withColumn("_o", F.first("open").over(asc.rowsBetween(Window.unboundedPreceding,
                                                                  Window.unboundedFollowing)))
         .withColumn("_c", F.first("close").over(desc.rowsBetween(Window.unboundedPreceding,
                                                                   Window.unboundedFollowing))))
    low = F.when(F.max(F.isnan("low").cast("int")) == 1, F.lit(float("nan"))).otherwise(F.min("low"))
    return (d.groupBy("symbol", "trade_date")
            .agg(low.alias("day_low"), F.max("high").alias("day_high"),
                 F.first("_o").alias("day_open"), F.first("_c").alias("day_close"),
                 F.sum("volume").alias("total_volume")))


@SETTINGS
@given(rows=bar_rows())
def test_aggregate_and_window_candles_agree(spark, rows):
    df = spark.createDataFrame(rows, HISTORY_SCHEMA)
    assert_same_rows(rows_of_spark(daily_candles(df)), rows_of_spark(_window_candles(df)), rel=1e-12)


measures = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))
# Made-up symbols with quotes, backslashes and non-ASCII text.
symbols = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
