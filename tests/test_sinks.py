"""Day-partitioned writes: replace, empty, overwrite with sub-partitions."""

import datetime as dt
import os

from barflow.sinks.tables import overwrite_days, replace_days, write_full

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
SCHEMA = "v long, day date, b long"


def _rows(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path)
                  .select("v", "day", "b").collect())


def _base(spark, tmp_path, by=("day",)):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, D1, 10), (2, D2, 10), (3, D2, 11), (4, D3, 12)], SCHEMA)
    w = df.write.mode("overwrite").partitionBy(*by)
    w.parquet(path)
    return path


def test_replace_days_touches_only_named_days(spark, tmp_path):
    path = _base(spark, tmp_path)
    new = spark.createDataFrame([(9, D2, 10)], SCHEMA)
    replace_days(spark, new, path, "day", empty_days=[D3])
    assert _rows(spark, path) == [(1, D1, 10), (9, D2, 10)]
    # Rerunning gives the same table.
    replace_days(spark, new, path, "day", empty_days=[D3])
    assert _rows(spark, path) == [(1, D1, 10), (9, D2, 10)]


def test_overwrite_days_with_sub_partitions(spark, tmp_path):
    path = _base(spark, tmp_path, by=("day", "b"))
    keep = spark.createDataFrame([(3, D2, 11)], SCHEMA)
    schema = spark.read.schema(SCHEMA).parquet(path).schema
    overwrite_days(spark, keep, path, schema, ["day", "b"], [D2, D3])
    assert _rows(spark, path) == [(1, D1, 10), (3, D2, 11)]
    assert sorted(os.listdir(f"{path}/day=2024-01-02")) == ["b=11"]
    assert not os.path.exists(f"{path}/day=2024-01-03")


def test_write_full_one_file_per_small_day(spark, tmp_path):
    df = spark.createDataFrame([(i, D1 if i % 2 else D2, 0) for i in range(20)], SCHEMA)
    path = str(tmp_path / "w")
    write_full(df, path, "day", ["v"])
    for d in ("day=2024-01-01", "day=2024-01-02"):
        files = [f for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")]
        assert len(files) == 1
