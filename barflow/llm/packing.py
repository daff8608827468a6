"""Packing of tokenised texts into training sequences of a fixed length.

Bounded-space online packing: each partition keeps a fixed number of open
windows. A text first fills whole sequences of its own. What remains goes
into the open window that it fills best. When no window has room and no more
may be opened, the fullest one is emitted, its gap closed with the head of
the waiting text. At the end of the partitions, the open windows of
neighbouring partitions are merged; only the last sequence of each such
group is left short.

Texts are read once, in the order of the scan. A partition holds a few
thousand tokens in open windows, whatever its size.

Defined cases: a null text is an empty one, and an empty text still takes its
closing token. The string of a special token is encoded as that token. A document id that occurs in two rows is packed twice. Other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.tokens import read_tokenizer, token_ids
from barflow.session import cut_lineage

END = 0                  # id that closes each text
MERGED_PARTITIONS = 64   # neighbouring partitions whose open windows are merged

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Windows:
    """Open windows of one partition, and the finished pieces so far."""

    def __init__(self, length: int, most: int, first_id: int):
        self.length, self.most, self.next_id = length, most, first_id
        self.open: list[tuple[int, list]] = []   # tokens held, pieces
        self.done: list[tuple] = []

    def emit(self, pieces: list) -> None:
        at = 0
        for doc, start, ids, total in pieces:
            self.done.append((doc, start, len(ids), ids.tobytes(), total, self.next_id, at))
            at += len(ids)
        self.next_id += 1

    def add(self, doc: int, start: int, ids: np.ndarray, total: int) -> None:
        """Place the tokens ``ids``, which begin at ``start`` in a text of ``total``."""
        while len(ids) >= self.length:
            self.emit([(doc, start, ids[:self.length], total)])
            ids, start = ids[self.length:], start + self.length
        while len(ids):
            room = [(held, k) for k, (held, _) in enumerate(self.open)
                    if held + len(ids) <= self.length]
            if room:
                held, k = max(room)
                held, pieces = self.open.pop(k)
            elif len(self.open) < self.most:
                held, pieces = 0, []
            else:
                k = max(range(len(self.open)), key=lambda k: self.open[k][0])
                held, pieces = self.open.pop(k)
            fits = min(len(ids), self.length - held)
            pieces.append((doc, start, ids[:fits], total))
            if held + fits == self.length:
                self.emit(pieces)
            else:
                self.open.append((held + fits, pieces))
            ids, start = ids[fits:], start + fits

    def taken(self) -> pa.RecordBatch:
        """The pieces finished since the last call."""
        columns = list(zip(*self.done)) or [[]] * len(_SCHEMA)
        self.done = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, _SCHEMA.types)], schema=_SCHEMA)


def pack_sequences(docs: DataFrame, tokenizer: str, length: int = 1024, windows: int = 16,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all texts: one row per run of tokens that lies in one sequence.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers; ``start`` is its place in its text, ``offset`` its place in its
    sequence. ``tokenizer`` is the path of a byte-level BPE model file.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_tokenizer(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held = Windows(length, windows, part << 32)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(model.value, text.as_py() or "", special=True)
                ids = np.append(ids, END).astype("<u4")
                held.add(doc, 0, ids, len(ids))
                if len(held.done) >= 512:
                    yield held.taken()
        yield held.taken()
        # Still open: negative ids name the partition and the window.
        held.next_id = -((part + 1) << 16)
        for _, pieces in held.open:
            held.emit(pieces)
        yield held.taken()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    pieces = cut_lineage(rows.mapInArrow(pack, PIECES))

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        number = -group["sequence_id"][0].as_py() >> 16
        merged = Windows(length, 1, (1 << 62) | (number << 32))
        for doc, start, ids, total in zip(*(group[c].to_pylist() for c in
                                            ("doc_id", "start", "ids", "doc_tokens"))):
            merged.add(doc, start, np.frombuffer(ids, "<u4"), total)
        for _, rest in merged.open:
            merged.emit(rest)
        return pa.Table.from_batches([merged.taken()])

    partition = F.shiftright(-F.col("sequence_id") - 1, 16)
    left = (pieces.where("sequence_id < 0")
            .groupBy(F.floor(partition / MERGED_PARTITIONS)).applyInArrow(merge, PIECES))
    return pieces.where("sequence_id >= 0").unionByName(left)
