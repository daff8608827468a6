"""Reading bars from an outside relational database.

One JDBC query per UTC day in parallel: each day becomes a predicate, so
each task reads one day with its own connection and the database filters
on its time index.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.time import as_date


def day_predicates(first, last, time_col: str = "timestamp") -> list[str]:
    """One half-open time-range predicate per UTC day from first to last."""
    d, end = as_date(first), as_date(last)
    out = []
    while d <= end:
        n = d + dt.timedelta(days=1)
        out.append(f"{time_col} >= '{d.isoformat()} 00:00:00' AND {time_col} < '{n.isoformat()} 00:00:00'")
        d = n
    return out


def read_bars_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                   first_day, last_day, time_col: str = "timestamp") -> DataFrame:
    """Bars of the given days, one parallel partition per day."""
    return spark.read.jdbc(url, table, predicates=day_predicates(first_day, last_day, time_col),
                           properties=properties)
