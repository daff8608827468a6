"""Exact duplicates of texts, found by an exchange of compressed fingerprints.

Texts are equal if they are identical once white space is deleted. Few texts
of a corpus have a copy, so whole texts are compared only where a short
fingerprint says that there may be one:

1. Every partition sorts its distinct fingerprints and sends each **owner** of
   a range of values its part. Differences of neighbouring values are
   Golomb-coded, at about two bits more than the logarithm of their mean.
2. An owner returns a **bitmap** for each message: the values that another
   message holds too. Values that occur twice within a partition are marked
   before they are sent, so copies are never sent one by one.
3. The marked rows are **suspects**. Their whole texts are shuffled and compared
   byte by byte. Copies are combined before the shuffle, so a group of
   any size costs a task one text.

Of equal texts, the row with the most code points in its original text stays,
then the one with the smallest id.

Defined cases: a null text is an empty one, and texts of white space are equal
to it. Rows with a repeated or null id are separate rows; exactly one of a
group stays, and a null id comes last. An empty table gives no rows. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.columns import SPACE
from barflow.llm.groups import attach
from barflow.session import cut_lineage, stored_result

BITS = 48                # of a fingerprint; unequal texts that share one are told apart later
OWNED = 1 << 22          # fingerprints that an owner expects
SENT_ROWS = 1 << 18      # most fingerprints of a message


def golomb_encode(gaps: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code non-negative integers: bits of a remainder, unary quotients, remainders.

    The divisor is the power of two below the mean.
    """
    low = max(int(gaps.mean()), 1).bit_length() - 1
    ends = np.cumsum((gaps >> low) + 1)
    unary = np.zeros(int(ends[-1]), dtype=np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(low)) & 1
    return low, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(n: int, low: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The ``n`` integers that ``golomb_encode`` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))
    gaps = (np.diff(ends, prepend=-1) - 1) << low
    bits = np.unpackbits(np.frombuffer(rest, np.uint8), count=n * low).reshape(n, low)
    return gaps + (bits.astype(np.int64) << np.arange(low)).sum(axis=1)


def _without_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SPACE, text)


def _sent(prints: DataFrame, owners: int) -> DataFrame:
    """Messages of ``part`` and ``print`` rows: each part's sorted values, by owner."""
    width = -(-(1 << BITS) // owners)

    def messages(part: int, values: np.ndarray, first: int) -> pa.RecordBatch:
        values, times = np.unique(values, return_counts=True)
        owner = values // width
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        rows = []
        for k, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(values)])):
            code = golomb_encode(np.diff(values[a:b], prepend=owner[a] * width))
            rows.append((first + k, part, int(owner[a]), int(b - a), *code, np.packbits(times[a:b] > 1).tobytes()))
        names = ["message", "part", "owner", "n", "low", "unary", "rest", "repeated"]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 36, {}
        for batch in batches:
            parts, values = (c.to_numpy() for c in batch.columns)
            for part in np.unique(parts).tolist():
                held = waiting.setdefault(part, [])
                held.append(values[parts == part])
                if sum(map(len, held)) >= SENT_ROWS:
                    yield messages(part, np.concatenate(waiting.pop(part)), number)
                    number += owners
        for part, held in waiting.items():
            yield messages(part, np.concatenate(held), number)
            number += owners

    return prints.mapInArrow(send, "message long, part long, owner long, n long, low long, "
                                   "unary binary, rest binary, repeated binary")


def _values(row: dict, width: int) -> np.ndarray:
    gaps = golomb_decode(row["n"], row["low"], row["unary"], row["rest"])
    return np.cumsum(gaps) + row["owner"] * width


def _marked(sent: DataFrame, owners: int) -> DataFrame:
    """``part`` and ``print`` of every fingerprint that occurs more than once."""
    width = -(-(1 << BITS) // owners)

    def reply(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        lists = [_values(r, width) for r in rows]
        values, times = np.unique(np.concatenate(lists), return_counts=True)
        shared, found = values[times > 1], []
        for row, own in zip(rows, lists):
            repeated = np.unpackbits(np.frombuffer(row["repeated"], np.uint8), count=row["n"]) > 0
            marks = repeated | np.isin(own, shared, assume_unique=True)
            if marks.any():
                found.append((row["message"], np.packbits(marks).tobytes()))
        return pa.table({"message": pa.array([m for m, _ in found], pa.int64()),
                         "marks": pa.array([b for _, b in found], pa.binary())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                marks = np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=row["n"]) > 0
                values = _values(row, width)[marks]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), row["part"])), pa.array(values)], ["part", "print"])

    replies = sent.groupBy("owner").applyInArrow(reply, "message long, marks binary")
    return sent.join(replies, "message").mapInArrow(read, "part long, print long")


@stored_result
def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the id of the row of its group that stays; the digest is
    that of the text without white space.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), _without_space(text).alias("bare"),
                        F.length(text).alias("points"))
    rows = cut_lineage(texts.select("doc_id", "points", F.unhex(F.sha2(F.col("bare").cast("binary"), 256)).alias("digest"),
                                    F.spark_partition_id().cast("long").alias("part"),
                                    F.monotonically_increasing_id().alias("row")))
    total = rows.count()
    owners = -(-total // OWNED) or 1
    short = F.conv(F.hex(F.substring("digest", 1, BITS // 8)), 16, 10).cast("long")
    prints = rows.withColumn("print", short)

    sent = cut_lineage(_sent(prints.select("part", "print"), owners))
    suspects = cut_lineage(prints.join(_marked(sent, owners), ["part", "print"], "left_semi").drop("part", "print"))
    wanted = suspects.select(F.col("doc_id").alias("wanted")).distinct()
    equal = (texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
             .groupBy("bare").count().where("count > 1")
             .select(F.unhex(F.sha2(F.col("bare").cast("binary"), 256)).alias("digest")))
    # Complements turn the smallest id and row into the largest.
    best = F.max(F.struct("points", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row")))
    groups = cut_lineage(suspects.groupBy("digest").agg(F.count("*").alias("group_size"), best.alias("best"))
                         .join(equal, "digest", "left_semi"))
    alone = F.col("group_size").isNull()
    return attach(rows, groups, "digest", "group_size", total).select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.bitwise_not("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.bitwise_not("best.row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
