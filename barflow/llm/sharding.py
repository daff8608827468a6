"""Contiguous shards of nearly equal bytes, with equal texts kept together.

Texts are ordered by a hash, and all rows with one hash form an atomic group.
The smallest feasible capacity of a shard is found by binary search: a
capacity is feasible if filling shards greedily in order needs no more shards
than there are. The shards are then cut within that capacity.

The group sizes never reach the driver. It sees the bytes of a few thousand
ranges of the hash order. A range that cannot hold a cut stays one number;
one that may is split into finer ranges by another pass over the sizes, until
the capacity is exact. Each pass splits by a factor of 256, so the number of
passes follows the logarithm of the number of texts.

Defined cases: a null text has no bytes and counts as an empty one; each row
weighs one byte more than its text. Rows with a repeated id are separate
rows. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from barflow.session import cut_lineage

FIRST_BITS, MORE_BITS = 12, 8
SLOT_BUCKETS = 1024


def _ranges(rows: DataFrame, shift: int) -> np.ndarray:
    """Bytes, first and last key of each range of keys that agree above ``shift`` bits."""
    found = (rows.groupBy(F.shiftright("key", shift).alias("range"))
             .agg(F.sum("size").alias("bytes"), F.min("key").alias("first"), F.max("key").alias("last"))
             .select("bytes", "first", "last", F.lit(shift).cast("long").alias("shift")).toArrow())
    return np.array([c.to_numpy() for c in found.columns], dtype=np.int64).T


def _fill(ends: np.ndarray, loose: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """Where greedy filling cuts. Ranges marked ``loose`` may be cut anywhere inside."""
    cuts, at = [], 0
    for _ in range(shards):
        k = int(np.searchsorted(ends, at + capacity, "right"))
        if k == len(ends):
            at = ends[-1]
        else:
            at = at + capacity if loose[k] else max(at, ends[k - 1] if k else 0)
        cuts.append(at)
    return np.array(cuts)


def _least_capacity(ends: np.ndarray, loose: np.ndarray, shards: int) -> int:
    low, high = -(-int(ends[-1]) // shards), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, loose, middle, shards)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def least_cuts(rows: DataFrame, shards: int) -> tuple[list[int], int]:
    """First key of each shard but the first, and the smallest feasible capacity.

    ``rows`` has ``key`` (long) and ``size`` (long, positive).
    """
    ranges = _ranges(rows, 64 - FIRST_BITS)
    if not len(ranges):
        return [], 0
    while True:
        ranges = ranges[np.argsort(ranges[:, 1])]
        size, first, last, shift = ranges.T
        ends, many = np.cumsum(size), first < last
        hard = np.zeros(len(size), dtype=bool)
        low, high = _least_capacity(ends, many, shards), _least_capacity(ends, hard, shards)
        if low == high:
            break
        split = many & (size > ends[-1] // (16 * shards))  # a large group hides in these
        if not split.any():
            near = _fill(ends, hard, low, shards), _fill(ends, many, high, shards)
            for a, b in zip(*near):
                split |= many & (ends > a) & (ends - size < b)
        parts = [ranges[~split]]
        for s in np.unique(shift[split]):
            finer = max(0, int(s) - MORE_BITS)
            chosen = [int(k) >> int(s) for k in first[split & (shift == s)]]
            parts.append(_ranges(rows.where(F.shiftright("key", int(s)).isin(chosen)), finer))
        ranges = np.concatenate(parts)
    # Within the capacity, each shard takes its even part of what is left.
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        reach = int(np.searchsorted(ends, at + high, "right")) - 1
        k = min(reach, int(np.searchsorted(ends, at + (int(ends[-1]) - at) / left)))
        rest = ends[k + 1:] - ends[k]
        if len(rest) and _fill(rest, hard[k + 1:], high, left - 1)[-1] != rest[-1]:
            k = reach
        if k + 1 >= len(ends):
            break
        cuts.append(int(first[k + 1]))
        at = int(ends[k])
    return cuts, high


def shard_texts(docs: DataFrame, shards: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    Slots number the rows of a shard from 0 without a gap.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")))
    cuts, _ = least_cuts(rows, shards)
    shard = sum((F.when(F.col("key") >= c, 1).otherwise(0) for c in cuts), F.lit(0)).cast("int")
    placed = (rows.withColumn("shard", shard)
              .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_BUCKETS)).cast("int")))
    # A slot is the rank in its bucket after the rows of the buckets before.
    counts = placed.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32"))
    return (placed.withColumn("rank", rank).join(F.broadcast(offsets), ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("rank") - 1).alias("slot")))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write each text's row into the folder of its shard, files in slot order."""
    where = placed.select(F.col("doc_id").alias(id_col), "shard", "slot")
    (docs.drop("shard", "slot").join(where, id_col).repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
