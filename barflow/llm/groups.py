"""Joins and running totals whose keys may hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAVY_SHARE = 1000  # a key is heavy if it holds one row in so many, so there are no more such keys


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` with the columns of the one row in ``groups`` that has their ``key``.

    Rows without such a row get nulls. ``size`` in ``groups`` counts the rows
    of a key, ``total`` all rows. Heavy keys, at most ``HEAVY_SHARE`` of them,
    are sent to every task, so that their rows stay where they are. The others
    are joined by shuffling; each holds a small part of the rows.
    """
    heavy = F.col(size) * HEAVY_SHARE >= total
    few = F.broadcast(groups.where(heavy))
    rest = rows.join(few.select(key), key, "left_anti").join(groups.where(~heavy), key, "left")
    return rows.join(few, key).unionByName(rest)


def add(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def xor(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)).cast("long").bitwiseXOR(F.coalesce(b, F.lit(0)).cast("long"))


def totals_before(rows: DataFrame, keys: list[str], block: Column, order: list[str],
                  **totals: tuple[Callable, str, Callable]) -> DataFrame:
    """Totals over the rows of a key that come before each row.

    ``block`` never decreases along ``order``. A key of any size is summed block
    by block, then the blocks' totals in turn, so a task sorts a block and
    not a whole key. Each total names an aggregate function, its column and
    what combines two of its results.
    """
    rows = rows.withColumn("_block", block)
    inside = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(*keys, "_block").agg(*(f(c).alias(f"_{n}") for n, (f, c, _) in totals.items()))
              .select(*keys, "_block", *(f(f"_{n}").over(earlier).alias(f"_{n}") for n, (f, _, _) in totals.items())))
    found = rows.select("*", *(f(c).over(inside).alias(n) for n, (f, c, _) in totals.items()))
    return (found.join(blocks, [*keys, "_block"])
            .withColumns({n: both(F.col(f"_{n}"), F.col(n)) for n, (_, _, both) in totals.items()})
            .drop("_block", *(f"_{n}" for n in totals)))
