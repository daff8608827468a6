"""Recursive indicators (EMA, Wilder RSI), one symbol's days per task group.

Each value depends on the previous one, which no window frame expresses
exactly, so the days of a symbol -- one row per day, bounded by the
length of the history -- go to a grouped-map pandas function that runs
the recursion over an Arrow batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _ema_group(span: int):
    alpha = 2.0 / (span + 1.0)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        c = pdf["day_close"].to_numpy(dtype="float64")
        out = np.empty_like(c)
        acc = 0.0
        for i, x in enumerate(c):
            acc = x if i == 0 else alpha * x + (1.0 - alpha) * acc
            out[i] = acc
        return pd.DataFrame({"symbol": pdf["symbol"].to_numpy(),
                             "trade_date": pdf["trade_date"].to_numpy(),
                             "day_close": c, "ema": out})
    return run


def ema(daily: DataFrame, span: int = 20) -> DataFrame:
    """EMA of the daily close by its recursive definition."""
    return (daily.select("symbol", "trade_date", "day_close")
            .groupBy("symbol")
            .applyInPandas(_ema_group(span),
                           "symbol string, trade_date date, day_close double, ema double"))


def _rsi_group(n: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        c = pdf["day_close"].to_numpy(dtype="float64")
        dates = pdf["trade_date"].to_numpy()
        out = np.empty(max(len(c) - n, 0), dtype="float64")
        if len(c) > n:
            ch = np.diff(c)
            gain, loss = np.clip(ch, 0, None), np.clip(-ch, 0, None)
            ag, al = gain[:n].mean(), loss[:n].mean()
            for i in range(n, len(c)):
                if i > n:
                    ag = ((n - 1) * ag + gain[i - 1]) / n
                    al = ((n - 1) * al + loss[i - 1]) / n
                out[i - n] = 100.0 if al == 0 else 100.0 - 100.0 / (1.0 + ag / al)
        return pd.DataFrame({"symbol": pdf["symbol"].to_numpy()[n:],
                             "trade_date": dates[n:], "rsi": out})
    return run


def rsi(daily: DataFrame, n: int = 14) -> DataFrame:
    """Wilder RSI from the (n+1)-th kept day on."""
    return (daily.select("symbol", "trade_date", "day_close")
            .groupBy("symbol")
            .applyInPandas(_rsi_group(n), "symbol string, trade_date date, rsi double"))
