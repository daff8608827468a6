"""Aggregate expressions for bars.

Spark orders NaN above every number, so ``max`` already returns NaN when
any input is NaN, while ``min`` passes over it. Candle semantics want NaN
to propagate through both, and analytics want it ignored by both; the
helpers below state which one is meant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_nan(c) -> Column:
    """NaN test that is False (not NULL) for NULL input."""
    return F.coalesce(F.isnan(_c(c)), F.lit(False))


def is_real(c) -> Column:
    """Not NULL and not NaN."""
    return _c(c).isNotNull() & ~is_nan(c)


def nan_min(c) -> Column:
    """Minimum ignoring NULLs; NaN if any input is NaN."""
    return F.when(F.max(is_nan(c).cast("int")) == 1, F.lit(float("nan"))).otherwise(
        F.min(_c(c)))


def nan_max(c) -> Column:
    """Maximum ignoring NULLs; NaN if any input is NaN."""
    return F.max(_c(c))


def nan_sum(c) -> Column:
    """Sum ignoring NULLs; NaN if any input is NaN; NULL if all are NULL."""
    return F.sum(_c(c))


def real_min(c) -> Column:
    """Minimum over values that are neither NULL nor NaN."""
    return F.min(F.when(~is_nan(c), _c(c)))


def real_max(c) -> Column:
    """Maximum over values that are neither NULL nor NaN."""
    return F.max(F.when(~is_nan(c), _c(c)))


def first_by_time(value, ts="timestamp", seq="seq") -> Column:
    """Value of the earliest row; timestamp ties go to the lowest seq.

    The chosen row's value is returned as is, NULL or NaN. Among rows equal
    in time and seq (a stored copy with a lost value) a present value wins,
    then the smallest. The struct ordering key makes this a sort-based
    aggregate: each map task sorts only its own split before the partial
    aggregate, so the sort stays bounded per task at any data size, and
    both sides spill.
    """
    v = _c(value)
    return F.min_by(v, F.struct(_c(ts), _c(seq), v.isNull(), v))


def last_by_time(value, ts="timestamp", seq="seq") -> Column:
    """Value of the latest row; timestamp ties go to the highest seq.

    Among rows equal in time and seq a number wins over NaN and NaN over NULL,
    then the largest.
    """
    v = _c(value)
    return F.max_by(v, F.struct(_c(ts), _c(seq), is_real(v), v.isNotNull(), v))


def null_safe_distinct_count(*cols) -> Column:
    """Distinct count of a tuple where NULL equals NULL and NaN equals NaN.

    Spark's ``count(DISTINCT ...)`` skips tuples holding a NULL; wrapping
    the tuple in a struct counts NULL as a value. Spark normalises NaN in
    grouping, so all NaNs compare equal.
    """
    return F.count_distinct(F.struct(*[_c(c) for c in cols]))
