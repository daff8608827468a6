"""Connected components by iterative minimum-label propagation.

Each round, every node takes the smallest label among itself and its
neighbours: one join and one aggregate. Rounds stop when no label changes
(at most the graph's diameter). Labels are checkpointed every round to cut
the growing lineage; the checkpoint folder is the session's shared one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Component of each node: the smallest node name in its component."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = cut_lineage(both)
    labels = cut_lineage(both.select(F.col("a").alias("node")).distinct()
                         .withColumn("label", F.col("node")))
    while True:
        offered = (both.join(labels, both.a == labels.node)
                   .select(F.col("b").alias("node"), "label"))
        new = cut_lineage(labels.unionByName(offered).groupBy("node")
                          .agg(F.min("label").alias("label")))
        changed = (new.join(labels.withColumnRenamed("label", "_old"), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    return labels
