"""Physical plans: shuffles, pushdown and pruning, no Python on hot paths."""

import contextlib
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from barflow.functions.time import on_day
from barflow.operators.candles import daily_candles
from barflow.operators.daily import daily_bars, with_previous
from barflow.operators.quality import bar_quality_report, invalid_bar_rows
from barflow.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _count(plan: str, node: str) -> int:
    """Number of plan nodes named ``node`` (the numbered detail lines)."""
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, flags=re.M))


def _no_python(plan: str) -> bool:
    return not any(n in plan for n in ("BatchEvalPython", "ArrowEvalPython",
                                       "FlatMapGroupsInPandas", "MapInPandas"))


def test_candles_one_shuffle(spark, sf001):
    p = _plan(daily_candles(read_table(spark, sf001, "session_history")))
    assert _count(p, "Exchange") == 1 and _no_python(p)


def test_day_slice_pushed_to_scan(spark, sf001):
    df = (read_table(spark, sf001, "landed_bars")
          .where(on_day("timestamp", dt.date(2026, 3, 20)) & F.col("category").isin("stocks"))
          .select("symbol", "close"))
    p = _plan(df)
    assert "GreaterThanOrEqual(timestamp" in p and "LessThan(timestamp" in p
    assert "In(category" in p or "EqualTo(category" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    df = daily_candles(read_table(spark, sf001, "session_history"))
    scan = _plan(df)
    assert "category" not in scan.split("ReadSchema:")[1].split("\n")[0]
