"""Tables that a job writes for its own use, and when they are removed."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barflow.session import checkpoint_dir, cut_lineage, stored_result


def tables(spark):
    root = checkpoint_dir(spark)
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_a_stored_result_leaves_one_table(spark):
    @stored_result
    def inner(rows):
        return cut_lineage(rows.where("id > 2")).withColumn("n", F.lit(1))

    @stored_result
    def outer(rows):
        kept = inner(rows)
        return cut_lineage(kept).join(inner(kept).select("id"), "id")

    before = tables(spark)
    result = outer(spark.range(10))
    assert len(tables(spark) - before) == 1
    assert sorted(r.id for r in result.collect()) == list(range(3, 10))


def test_a_failed_run_leaves_no_table(spark):
    @stored_result
    def broken(rows):
        cut_lineage(rows)
        raise ValueError("made for the test")

    before = tables(spark)
    with pytest.raises(ValueError):
        broken(spark.range(3))
    assert tables(spark) == before
    cut_lineage(spark.range(3))  # a table of no such function stays
    assert len(tables(spark) - before) == 1


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    rows = cut_lineage(texts.mapInArrow(sizes, "bytes long")).collect()
    assert sum(r.bytes for r in rows) >= 30_000_000 and max(r.bytes for r in rows) < 5_000_000
