"""Price-return expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.aggregates import is_nan, is_real


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    x = _c(c)
    return x.isNotNull() & ~is_nan(x) & (F.abs(x) != F.lit(float("inf")))


def simple_return(close, open_) -> Column:
    """(close - open) / open, NULL unless the result is finite."""
    r = F.try_divide(_c(close) - _c(open_), _c(open_))
    return F.when(is_finite(r), r)


def valid_open_close(open_, close) -> Column:
    """Movers price filter: open real and above 0, close real."""
    return is_real(open_) & (_c(open_) > 0) & is_real(close)


def valid_close(close) -> Column:
    """Daily-bar filter: close real and above 0."""
    return is_real(close) & (_c(close) > 0)
