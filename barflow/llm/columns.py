"""Column helpers for expressions over arrays of words and lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read as often as they like.

    The optimiser merges neighbouring projections, and would then evaluate an
    array again for every use, even for every element of another array. A
    generator of one row stands between them.
    """
    row = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def words_of(text: Column) -> Column:
    """Words between ASCII white space; an empty array for a text without any."""
    bare = F.btrim(text, F.lit(SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
