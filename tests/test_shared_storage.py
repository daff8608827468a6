"""Jobs on a cluster whose session names a checkpoint folder, but no warehouse."""

import os

import pytest
from barflow.session import WAREHOUSE_KEY, warehouse_dir


@pytest.fixture()
def cluster(spark, monkeypatch):
    """The session as it looks on a cluster, with Spark's default warehouse."""
    named, default = spark.conf.get(WAREHOUSE_KEY), spark.conf.get("spark.sql.warehouse.dir")
    default = default.removeprefix("file:")
    os.makedirs(os.path.dirname(default), exist_ok=True)
    monkeypatch.chdir(os.path.dirname(default))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    spark.conf.set(WAREHOUSE_KEY, "")
    yield spark
    spark.conf.set(WAREHOUSE_KEY, named)


def test_tables_go_to_the_shared_folder(cluster):
    assert warehouse_dir(cluster) == cluster.conf.get("spark.checkpoint.dir")
