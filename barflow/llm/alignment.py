"""Alignment of two tokenizers over the same texts.

Both token lists of a text are lists of end offsets in its bytes. Where the two
have an end in common, the text is cut into groups, each of whole tokens on
both sides. Within a group, two tokens are **linked** if their bytes overlap.

The common ends come from a **galloping intersection**: the shorter list is
read in order, and each of its blocks is looked up in the longer one from where the last block ended,
by steps that double until they pass it and a binary search in between. The
ranks found tell the common ends, and the differences between neighbouring ranks
the range of tokens that each token overlaps.

A link's weight is the number of links between the same two ids in all texts.
Links are counted in chunks of texts. Only a chunk's distinct pairs of ids are
shuffled to be summed, and their sums return to the chunk.

Defined cases: a null or empty text has no tokens, nor has one whose tokens do
not give back its bytes. Strings of special tokens are ordinary text. Rows
with a repeated id are separate rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.tokens import byte_tokens, read_tokenizer, token_ids
from barflow.session import cut_lineage, stored_result

BLOCK = 256              # ends that are looked up at a time
LETTERS = 1 << 19        # of the texts that are aligned together, at least one
CHUNK_LINKS = 1 << 21    # links after which a chunk of texts is closed

_ROWS = pa.schema([("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                   ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                   ("groups", pa.string()), ("slots", pa.binary()),
                   ("pairs", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])))])
_SCHEMA = ("chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "groups string, slots binary, pairs array<struct<a:int,b:int,n:bigint>>")


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of ``short``, how many values of ``long`` are smaller. Both ascend."""
    ranks, at = np.empty(len(short), dtype=np.int64), 0
    for k in range(0, len(short), BLOCK):
        block, step = short[k:k + BLOCK], BLOCK
        while at + step < len(long) and long[at + step - 1] < block[-1]:
            step *= 2
        ranks[k:k + BLOCK] = at + np.searchsorted(long[at:at + step], block)
        at = int(ranks[min(k + BLOCK, len(short)) - 1])
    return ranks


class Alignment:
    """Common ends and links of two lists of token ends that reach equally far."""

    def __init__(self, a: np.ndarray, b: np.ndarray):
        swap = len(b) < len(a)
        short, long = (b, a) if swap else (a, b)
        ranks = gallop(short, long)
        cut = long[ranks] == short if len(short) else np.zeros(0, dtype=bool)
        other = np.zeros(len(long), dtype=bool)
        other[ranks[cut]] = True
        # A token overlaps those from the one after the end before it to the one that holds its own end.
        first = np.concatenate([[0], (ranks + cut)[:-1]]) if len(short) else ranks
        reach = ranks - first + 1
        own = np.repeat(np.arange(len(short)), reach)
        met = np.arange(len(own)) - np.repeat(np.cumsum(reach) - reach, reach) + np.repeat(first, reach)
        self.cut_a, self.cut_b = (other, cut) if swap else (cut, other)
        self.link_a, self.link_b = (met, own) if swap else (own, met)


class Tokenizers:
    """The two tokenizers in a worker, with each token's bytes and id as text."""

    def __init__(self, byte_model: str, piece_model: bytes):
        self.byte_model = byte_model
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        own = {i: t for t, i in byte_tokens(byte_model).items()}
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_a = self._table(own.get(i, b"") for i in range(max(own) + 1))
        self.bytes_b = self._table(bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i)
                                   else name.replace("▁", " ").encode() for i, name in enumerate(names))
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        self.text_a = [self._table(f"{i}{end}".encode() for i in range(len(self.bytes_a))) for end in ",|"]
        self.text_b = [self._table(f"{i}{end}".encode() for i in range(len(self.bytes_b))) for end in ",;"]

    @staticmethod
    def _table(values) -> np.ndarray:
        return np.array([*values, None], dtype=object)[:-1]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text in both, none where they do not give back its bytes."""
        a = [token_ids(self.byte_model, " " + t, special=False) if t else np.zeros(0, np.uint32) for t in texts]
        b = [np.array(ids, dtype=np.int64) for ids in self.pieces.encode(texts, num_threads=1)]
        for k, text in enumerate(texts):
            whole = (" " + text).encode() if text else b""
            if b"".join(self.bytes_a[a[k]]) != whole or b"".join(self.bytes_b[b[k]]) != whole:
                a[k], b[k] = a[k][:0], b[k][:0]
        return a, b

    def groups(self, a: np.ndarray, b: np.ndarray, found: Alignment) -> np.ndarray:
        """Texts of all ids in the order of their groups, each with what follows it."""
        out = np.empty(len(a) + len(b), dtype=object)
        group_a, group_b = (np.cumsum(c) - c for c in (found.cut_a, found.cut_b))
        last_a, last_b = np.flatnonzero(found.cut_a), np.flatnonzero(found.cut_b)
        place_a = np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]
        place_b = np.arange(len(b)) + (last_a + 1)[group_b]
        for ids, place, cut, text in ((a, place_a, found.cut_a, self.text_a), (b, place_b, found.cut_b, self.text_b)):
            out[place[~cut]], out[place[cut]] = text[0][ids[~cut]], text[1][ids[cut]]
        return out


@lru_cache(maxsize=1)
def tokenizers(byte_model: str, piece_model: bytes) -> Tokenizers:
    """The tokenizers of a Python worker, built once."""
    return Tokenizers(byte_model, piece_model)


def _planes(slots: np.ndarray) -> bytes:
    """Integers, their low bytes first and their high bytes last, compressed."""
    return pa.compress(slots.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _slots(data: bytes, n: int) -> np.ndarray:
    planes = pa.decompress(data, decompressed_size=4 * n, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, n).T.copy().view("<u4").ravel()


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a few rows at a time."""
    for batch in batches:
        ids, texts, letters = [], [], 0
        for doc, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc.as_py())
            texts.append(text.as_py() or "")
            letters += len(texts[-1])
            if letters >= LETTERS:
                yield ids, texts
                ids, texts, letters = [], [], 0
        if ids:
            yield ids, texts


class _Chunk:
    """Texts aligned since the last chunk was closed, and the id pairs of their links."""

    def __init__(self, number: int):
        self.number, self.rows, self.keys, self.links = number, [], [], 0

    def close(self) -> pa.RecordBatch:
        slots, pairs = pd.factorize(np.concatenate(self.keys))
        times, at, rows = np.bincount(slots, minlength=len(pairs)), 0, []
        for row in self.rows:
            rows.append({**row, "chunk": self.number, "slots": _planes(slots[at:at + row["n_links"]])})
            at += row["n_links"]
        struct = pa.StructArray.from_arrays([pa.array(c, t) for c, t in (
            (pairs >> 32, pa.int32()), (pairs & 0xFFFFFFFF, pa.int32()), (times, pa.int64()))], ["a", "b", "n"])
        texts = pa.RecordBatch.from_pylist(rows, schema=_ROWS)
        listed = pa.ListArray.from_arrays(pa.array([None] * len(rows) + [0, len(pairs)], pa.int32()), struct)
        # The chunk's own row follows those of its texts.
        columns = [pa.concat_arrays([c, pa.array([self.number] if name == "chunk" else [None], c.type)])
                   for name, c in zip(_ROWS.names, texts.columns)]
        columns[-1] = listed.cast(_ROWS.field("pairs").type)
        return pa.RecordBatch.from_arrays(columns, schema=_ROWS)


@stored_result
def align_tokenizers(docs: DataFrame, byte_model: str, piece_model: str, with_groups: bool = False,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: tokens of both tokenizers, their groups and links.

    ``byte_model`` is the path of a byte-level BPE file (A), ``piece_model`` that of a
    piece model (B), which puts a space before each text; A gets one too.
    Groups read ``a1,a2|b1;a3|b2,b3``. Their digest is always given, the text
    itself in ``groups`` if ``with_groups``. ``count_sum`` adds the weights of all
    links; ``n_best`` counts those with the greatest weight of their B id.
    """
    context = docs.sparkSession.sparkContext
    with open(piece_model, "rb") as file:
        models = context.broadcast((read_tokenizer(byte_model), file.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*models.value)
        chunk = _Chunk(TaskContext.get().partitionId() << 32)
        for docs, texts in _together(batches):
            ids_a, ids_b = both.encode(texts)
            a, b = (np.concatenate(ids).astype(np.int64) for ids in (ids_a, ids_b))
            found = Alignment(np.cumsum(both.lengths_a[a]), np.cumsum(both.lengths_b[b]))
            words, keys = both.groups(a, b, found), (a[found.link_a] << 32) | b[found.link_b]
            to_a, to_b = (np.cumsum([0, *map(len, ids)]) for ids in (ids_a, ids_b))
            links, cuts = np.searchsorted(found.link_a, to_a), np.concatenate([[0], np.cumsum(found.cut_a)])[to_a]
            for k, doc in enumerate(docs):
                text = b"".join(words[to_a[k] + to_b[k]:to_a[k + 1] + to_b[k + 1]])[:-1]
                chunk.rows.append({
                    "doc_id": doc, "n_a": len(ids_a[k]), "n_b": len(ids_b[k]), "n_groups": cuts[k + 1] - cuts[k],
                    "n_links": links[k + 1] - links[k], "groups": text.decode() if with_groups else None,
                    "groups_sha256": hashlib.sha256(text).hexdigest() if text else ""})
            chunk.keys.append(keys)
            chunk.links += len(keys)
            if chunk.links >= CHUNK_LINKS:
                yield chunk.close()
                chunk = _Chunk(chunk.number + 1)
        if chunk.rows:
            yield chunk.close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = cut_lineage(rows.mapInArrow(align, _SCHEMA))
    pairs = rows.where("pairs IS NOT NULL").select("chunk", F.posexplode("pairs").alias("slot", "pair"))
    pairs = pairs.select("chunk", "slot", "pair.*")
    most = F.max("weight").over(Window.partitionBy("b"))  # a row for each A id at most
    weights = (pairs.groupBy("a", "b").agg(F.sum("n").alias("weight"))
               .select("a", "b", "weight", (F.col("weight") == most).alias("best")))
    known = pairs.join(weights, ["a", "b"]).select("chunk", "slot", "weight", "best")

    def weigh(texts: pa.Table, known: pa.Table) -> pa.Table:
        slot = known["slot"].to_numpy()
        weight, best = np.zeros(len(slot), np.int64), np.zeros(len(slot), np.int64)
        weight[slot], best[slot] = known["weight"].to_numpy(), known["best"].to_numpy()
        held = [_slots(data.as_py(), n) for data, n in zip(texts["slots"], texts["n_links"].to_pylist())]
        return (texts.drop_columns(["of", "slots"])
                .append_column("n_best", pa.array([int(best[s].sum()) for s in held], pa.int64()))
                .append_column("count_sum", pa.array([int(weight[s].sum()) for s in held], pa.int64())))

    texts = rows.where("pairs IS NULL").withColumnRenamed("chunk", "of").drop("pairs")
    result = (texts.groupBy("of").cogroup(known.groupBy("chunk")).applyInArrow(
        weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
               "n_best long, count_sum long"))
    return result if with_groups else result.drop("groups")
