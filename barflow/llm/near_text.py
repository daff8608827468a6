"""Near-duplicate texts: bottom-k sketches, inverted lists, exact Jaccard.

Two texts are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold. Texts with equal sets form one class and are compared
once. The steps for the classes:

1. A **sketch** keeps the smallest hashes of a set, in four bytes each. The
   smallest hashes of a union are found from two sketches, so sketches estimate similarity.
2. **Inverted lists** gather the classes that keep a value. Each class enters
   the rarest of its very smallest values only, in full length: two similar texts share so many kept values that
   they also share one of the rarest. Passages that many texts repeat fill no
   list unless they make up most of a text. Of lists with the same members, one stays.
3. **Blocks.** Long lists are cut into blocks of bounded size, and one member
   drawn for the list joins each of them. Tasks compare the sketches of a block
   pair by pair. What leaves a task is not the pairs but the members that have
   one, so a group of any density costs a row for each member.
4. **Links.** The full sets of these members are compared within their block, and
   each member is linked to the smallest one that it reaches.
5. **The rest.** Where members of a long list are still unconnected, its blocks are
   compared with each other in the same way. No member is left out.

Connected components follow from the links.

The sketch estimates have a margin of over four standard deviations, so a
link right at it is missed with a probability below 1e-4; sets no larger than a
sketch are compared exactly.

Defined cases: a null or empty text, or one of white space, has an empty set
and is linked with nothing, other empty texts included. Rows equal in text
share a component. Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.shingles import shingle_sets, small_batches
from barflow.session import cut_lineage, stored_result

SKETCH = 128          # hashes kept of each set, for estimates
SHORT = np.uint64(33) # bits that a hash in a sketch lacks; 31 remain
LISTED = 32           # smallest hashes of a set, candidates for inverted lists
COMMON = 16           # two similar sets share at least so many of LISTED
MARGIN = 0.15         # an estimate this far below the threshold rules a pair out
RARITY_BUCKETS = 1 << 20
BLOCK = 512           # members in a block of a list
BLOCK_SHINGLES = 1 << 22  # size of all sets in a block
COLUMNS = 1024        # values that are counted at a time in such a group


def sketch_texts(docs: DataFrame, width: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: size of the shingle set, a digest that equal sets share, its smallest hashes, the sketch."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, digests, least, sketches = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                least.append(s[:LISTED].view(np.int64))
                sketches.append(np.unique((s[:2 * SKETCH] >> SHORT).astype(np.int32))[:SKETCH])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 _lists(least), _lists(sketches, pa.int32())], ["doc_id", "n_shingles", "digest", "least", "sketch"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, least array<long>, sketch array<int>")


def _lists(rows: list[np.ndarray], values: pa.DataType = pa.int64()) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, values))


def _rarity(classes: DataFrame) -> np.ndarray:
    """How many kept values fall into each of a fixed number of buckets."""
    counts = (classes.select(F.explode("least").alias("value"))
              .select(F.pmod("value", F.lit(RARITY_BUCKETS)).cast("int").alias("bucket"))
              .groupBy("bucket").count().toArrow())
    out = np.zeros(RARITY_BUCKETS, dtype=np.int64)
    out[counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    return np.minimum(out, np.iinfo(np.int32).max).astype(np.int32)


def _listed_values(classes: DataFrame, threshold: float) -> DataFrame:
    """The rarest kept values of each class, ``listed``, which put it into inverted lists."""
    rarity = classes.sparkSession.sparkContext.broadcast(_rarity(classes))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = batch.column(2)
            flat, bounds = least.values.to_numpy(), least.offsets.to_numpy()
            listed = []
            for i, n in enumerate(batch.column(1).to_numpy()):
                kept = flat[bounds[i]:bounds[i + 1]]
                shared = min(int(np.ceil(threshold * n - 1e-9)), COMMON)
                order = np.lexsort((kept, rarity.value[kept % RARITY_BUCKETS]))
                listed.append(kept[order[:len(kept) - shared + 1]])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _lists(listed)],
                                             ["doc_id", "n_shingles", "listed"])

    return (classes.select("doc_id", "n_shingles", "least")
            .mapInArrow(choose, "doc_id long, n_shingles long, listed array<long>"))


def _shared_lists(entries: DataFrame) -> DataFrame:
    """Entries of lists with two members or more, with the number of blocks and the member drawn for the list.

    Lists with the same members are one list, which keeps the smallest value.
    """
    drawn = F.min_by("doc_id", F.xxhash64("value", "doc_id"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("long")
    lists = (entries.groupBy("value")
             .agg(F.count("*").alias("members"), F.min("doc_id").alias("least"),
                  F.bit_xor(F.xxhash64("doc_id")).alias("all"), blocks.alias("blocks"), drawn.alias("head"))
             .where("members > 1")
             .groupBy("members", "least", "all").agg(F.min(F.struct("value", "blocks", "head")).alias("list")))
    return entries.select("value", "doc_id").join(lists.select("list.*"), "value")


def _within_blocks(shared: DataFrame) -> DataFrame:
    """Every member in its block of each list, the drawn member in all blocks."""
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    return (shared.withColumn("own", F.explode(F.when(F.col("doc_id") == F.col("head"), every).otherwise(own)))
            .select("value", "doc_id", F.col("doc_id").alias("component"), "own",
                    F.col("own").alias("i"), F.col("own").alias("j")))


def _across_blocks(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of long lists whose members are not all connected, in every two blocks that may link them.

    The largest component of a list has blocks of its own, which meet those of the
    other members but not each other.
    """
    rows = cut_lineage(
        shared.where("blocks > 1").join(labels.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
        .select("value", "blocks", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    share = F.col("blocks") / F.col("members")
    mixed = (rows.groupBy("value", "blocks", "component").agg(F.count("*").alias("n"))
             .groupBy("value", "blocks").agg(F.sum("n").alias("members"), F.max("n").alias("most"),
                                             F.max_by("component", "n").alias("main"))
             .where("most < members")
             .select("value", "main", F.ceil(share * (F.col("members") - F.col("most"))).alias("others"),
                     F.ceil(share * F.col("most")).alias("mains")))
    zero, place = F.lit(0).cast("long"), F.xxhash64("doc_id")
    in_main = F.col("component") == F.col("main")
    own = F.when(in_main, F.col("others") + F.pmod(place, F.col("mains"))).otherwise(F.pmod(place, F.col("others")))
    met = F.col("others") + F.when(in_main, zero).otherwise(F.col("mains"))
    return (rows.join(mixed, "value").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(zero, met - 1)))
            .select("value", "doc_id", "component", "own",
                    F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def _candidates(places: DataFrame, shared: DataFrame, sketched: DataFrame, threshold: float) -> DataFrame:
    """Places of members whose sketches leave a link to another one in their block possible.

    A pair that meets in several lists is compared in the one with the smallest value.
    """
    listed = shared.groupBy("doc_id").agg(F.collect_set("value").alias("listed"))
    members = places.join(sketched.select("doc_id", "sketch").join(listed, "doc_id"), "doc_id")

    def compare(group: pa.Table) -> pa.Table:
        ids, parts, own = (group[c].to_numpy() for c in ("doc_id", "component", "own"))
        value, i, j = (group[c][0].as_py() for c in ("value", "i", "j"))
        earlier = _common_values([v[v < value] for v in map(np.asarray, group["listed"].to_numpy())]) > 0
        pairs = ~earlier & (parts[:, None] != parts[None, :]) & ((own[:, None] != own[None, :]) | (i == j))
        if pairs.any():
            pairs &= _possible([np.asarray(s) for s in group["sketch"].to_numpy()], threshold)
        return group.select(["value", "i", "j", "doc_id"]).filter(pa.array(pairs.any(axis=1)))

    return members.groupBy("value", "i", "j").applyInArrow(compare, "value long, i long, j long, doc_id long")


def _possible(sketches: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which two sketches leave the threshold possible."""
    common = _common_values(sketches)
    # Up to the smaller of two last hashes, both sketches are complete.
    whole = np.array([len(s) < SKETCH for s in sketches])
    last = np.array([s[-1] for s in sketches])
    last[whole] = np.iinfo(np.int32).max
    reach = np.stack([np.searchsorted(s, last, "right") for s in sketches])
    least = np.where(whole[:, None] & whole[None, :], threshold - 1e-9, threshold - MARGIN)
    return common >= least * (reach + reach.T - common)


def _links(places: DataFrame, docs: DataFrame, width: int, threshold: float,
           id_col: str, text_col: str) -> DataFrame:
    """Each member with the smallest one that it reaches in its block over links between full sets.

    Only the texts of these members are read for their sets.
    """
    places = cut_lineage(places)
    wanted = cut_lineage(places.select("doc_id").distinct())
    texts = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
             .join(wanted, "doc_id", "left_semi"))

    def confirm(group: pa.Table) -> pa.Table:
        ids = group["doc_id"].to_numpy()
        sets = list(shingle_sets(pa.concat_arrays(group["text"].chunks), width))
        sizes, common = np.array([len(s) for s in sets]), _common_values(sets)
        near = 100 * common >= round(100 * threshold) * (sizes[:, None] + sizes[None, :] - common)
        reached, before = ids, None
        while before is None or (reached != before).any():
            before = reached
            reached = np.where(near, before[None, :], before[:, None]).min(axis=1)
        linked = reached != ids
        return pa.table({"a": reached[linked], "b": ids[linked]})

    return places.join(texts, "doc_id").groupBy("value", "i", "j").applyInArrow(confirm, "a long, b long")


def _common_values(sets: list[np.ndarray]) -> np.ndarray:
    """Number of values that each two sets have in common."""
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(place, kind="stable")
    order = order[times[place[order]] > 1]
    owner, column = owner[order], (np.cumsum(times > 1) - 1)[place[order]]
    common = np.zeros((len(sets), len(sets)))
    for at in range(0, int((times > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, b - a)), dtype=np.float32)
        held[owner[a:b], column[a:b] - at] = 1
        common += held @ held.T
    return common


@stored_result
def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id reachable over links, and the row
    that bears it is the one kept.
    """
    sketched = cut_lineage(sketch_texts(docs, width, id_col, text_col))
    leaders = (sketched.where("n_shingles > 0").groupBy("digest", "n_shingles")
               .agg(F.min("doc_id").alias("leader"), F.count("*").alias("rows")))
    leaders = cut_lineage(leaders)
    classes = cut_lineage(sketched.select("doc_id", "n_shingles", "least")
                          .join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi"))

    listed = cut_lineage(_listed_values(classes, threshold))
    shared = cut_lineage(_shared_lists(listed.select("doc_id", "n_shingles", F.explode("listed").alias("value"))))

    def links(places: DataFrame) -> DataFrame:
        return cut_lineage(_links(_candidates(places, shared, sketched, threshold),
                                  docs, width, threshold, id_col, text_col))

    found = links(_within_blocks(shared))
    rest = links(_across_blocks(shared, connected_components(found)))
    labels = connected_components(found.unionByName(rest))

    named = (leaders.join(labels.select(F.col("node").alias("leader"), "component"), "leader", "left")
             .select("digest", "n_shingles", F.coalesce("component", "leader").alias("component")))
    return (sketched.select("doc_id", "n_shingles", "digest")
            .join(named, ["digest", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
