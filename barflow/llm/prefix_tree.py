"""Tree of the opening turns that conversations share.

A node stands for a distinct sequence of turns that some conversation begins
with. The tree tells how many tokens or bytes are stored or computed once, if
shared openings are. What lies below a node comes from an Euler tour:

1. A running hash names every conversation's openings, and equal names make one node.
2. Every node has an **enter** and an **exit** arc. Each arc knows the next one:
   the first child's, the next sibling's or the parent's.
3. The tour is **ranked as a list**: in every round, random arcs take over their
   successors, which shortens the list by about a quarter. A short rest is
   walked in one task, and the arcs taken over are placed in reverse order.
4. **Prefix sums** over the places give a node's subtree as the difference
   between its two arcs.

Conversations of any length and nodes with any number of children or members
are handled in blocks. A digest of a node's members reads them in order, as a stream.

Defined cases: a null role or text is empty. Turns without a number come first,
turns with the same number in an order given by their content. A table without
conversations gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.groups import add, attach, totals_before, xor
from barflow.session import cut_lineage, stored_result

REST = 1 << 16       # arcs that one task walks at the end
JOINED_IDS = 1000    # ids that are written as one string before they are hashed
NODE = ["depth", "x1", "x2"]


def _openings(turns: DataFrame) -> DataFrame:
    """Each conversation's openings: ``depth``, names of it and of the one before, bytes of the last text.

    A name is the exclusive or of hashes of all (place, turn) pairs, twice 64 bits.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.xxhash64(F.lit(1), role, text).alias("t1"), F.xxhash64(F.lit(2), role, text).alias("t2"),
                        F.octet_length(text).cast("long").alias("bytes"), F.lit(1).cast("long").alias("one"))
    rows = cut_lineage(rows)  # texts are read once, and do not move
    block = F.coalesce(F.shiftright("turn", 8), F.lit(-1 << 60))
    rows = totals_before(rows, ["conv_id"], block, ["turn", "t1", "t2"], place=(F.sum, "one", add))
    rows = rows.select("conv_id", (F.col("place") + 1).alias("depth"), "bytes",
                       *(F.xxhash64("place", t).alias(f"h{t[1]}") for t in ("t1", "t2")))
    rows = totals_before(rows, ["conv_id"], F.shiftright("depth", 8), ["depth"],
                         p1=(F.bit_xor, "h1", xor), p2=(F.bit_xor, "h2", xor))
    return rows.select("conv_id", "depth", "bytes", "p1", "p2", F.col("p1").bitwiseXOR(F.col("h1")).alias("x1"),
                       F.col("p2").bitwiseXOR(F.col("h2")).alias("x2"))


def _members_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id`` values, ascending and joined by commas."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = np.stack([batch.column(k).to_numpy() for k in range(3)])
            ids, new = batch.column(3).to_pylist(), np.flatnonzero((np.diff(node) != 0).any(axis=0)) + 1
            rows = []
            for a, b in zip([0, *new], [*new, len(ids)]):
                rows += [(*node[:, a].tolist(), ids[k], ",".join(map(str, ids[k:min(b, k + JOINED_IDS)])))
                         for k in range(a, b, JOINED_IDS)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield _digests(done)
        yield _digests([(*node, state.hexdigest())] if node else [])

    def _digests(rows: list) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, types)],
                                          [*NODE, "ends_sha256"])

    key = "depth long, x1 long, x2 long"
    joined = (ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
              .mapInArrow(join, f"{key}, first long, ids string"))
    return (joined.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(digest, f"{key}, ends_sha256 string"))


def list_places(links: DataFrame) -> DataFrame:
    """``arc`` and its ``place`` from 0 in the list that ``arc`` and ``next`` describe; the last has no next."""
    rows = cut_lineage(links.select("arc", "next", F.lit(1).cast("long").alias("span")))
    taken = []
    while rows.count() > REST:
        def coin(arc, salt=len(taken)):
            return F.xxhash64(arc, F.lit(salt)) > 0
        takes = F.col("next").isNotNull() & coin("arc") & ~coin("next")
        takers = rows.where(takes).select(F.col("arc").alias("taker"), F.col("next").alias("arc"),
                                          F.col("span").alias("ahead"))
        left = cut_lineage(rows.where(~takes).join(takers, "arc", "left"))
        taken.append(left.where("taker IS NOT NULL").select("arc", "taker", "ahead"))
        rows = left.select(F.coalesce("taker", "arc").alias("arc"), "next",
                           (F.col("span") + F.coalesce("ahead", F.lit(0))).alias("span"))

    def walk(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        after = {a: (n, s) for part in parts
                 for a, n, s in zip(part["arc"].tolist(), part["next"].tolist(), part["span"].tolist())}
        heads, place, out = set(after) - {n for n, _ in after.values()}, 0, []
        arc = heads.pop() if heads else -1
        while arc in after:
            out.append((arc, place))
            arc, span = after[arc]
            place += span
        yield pd.DataFrame(out, columns=["arc", "place"])

    rest = rows.select("arc", F.coalesce("next", F.lit(-1)).alias("next"), "span").repartition(1)
    places = cut_lineage(rest.mapInPandas(walk, "arc long, place long"))
    for part in reversed(taken):
        known = places.select(F.col("arc").alias("taker"), "place")
        places = places.unionByName(cut_lineage(
            part.join(known, "taker").select("arc", (F.col("place") + F.col("ahead")).alias("place"))))
    return places


def _tour(tree: DataFrame, families: DataFrame) -> DataFrame:
    """Links between the arcs of all nodes; node n enters as 2n and leaves as 2n + 1."""
    def link(rows: DataFrame, arc, after) -> DataFrame:
        return rows.select(arc.cast("long").alias("arc"), after.cast("long").alias("next"))

    node, parent = F.col("node") * 2, F.col("parent") * 2
    siblings = totals_before(tree.where("parent IS NOT NULL").select("node", "parent"), ["parent"],
                             F.shiftright("node", 12), ["node"], before=(F.max, "node", F.greatest))
    leaves = tree.join(families.select(F.col("parent").alias("node")), "node", "left_anti")
    return (link(families, parent, F.col("first") * 2)
            .unionByName(link(families, F.col("last") * 2 + 1, parent + 1))
            .unionByName(link(siblings.where("before IS NOT NULL"), F.col("before") * 2 + 1, node))
            .unionByName(link(leaves, node, node + 1))
            .unionByName(link(tree.where("parent IS NULL"), node + 1, F.lit(None))))


@stored_result
def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: its smallest member, its place in the tree, and sums over its subtree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations``
    may name further ``conv_id`` values, of conversations without turns. The
    root, of depth 0, has no text; all conversations are its members.
    ``saved_tokens`` adds up, over the subtree, the bytes of each last text for
    all members but one. ``ends_sha256`` digests the ids of the conversations
    that end at the node.
    """
    openings = cut_lineage(_openings(turns))
    last = openings.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        last = known.join(last, "conv_id", "left").fillna(0, NODE)
    last = cut_lineage(last)

    root = last.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    zero = {c: F.lit(0).cast("long") for c in [*NODE, "bytes", "p1", "p2"]}
    nodes = (openings.groupBy(*NODE).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                         *(F.min(c).alias(c) for c in ("bytes", "p1", "p2")))
             .unionByName(root.withColumns(zero)))
    nodes = cut_lineage(nodes.withColumn("node", F.monotonically_increasing_id()))
    total = nodes.count()

    above = F.struct((F.col("depth") - 1).alias("depth"), F.col("p1").alias("x1"), F.col("p2").alias("x2"))
    below = nodes.where("depth > 0").withColumn("above", above)
    parents = nodes.select(F.struct(*NODE).alias("above"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    families = cut_lineage(below.groupBy("above").agg(F.count("*").alias("n_children"), F.min("node").alias("first"),
                                                      F.max("node").alias("last")).join(parents, "above"))
    named = attach(below, families.drop("first", "last"), "above", "n_children", total).drop("above", "n_children")
    tree = cut_lineage(named.unionByName(nodes.where("depth = 0"), allowMissingColumns=True).drop("p1", "p2"))

    places = list_places(_tour(tree, families))
    children = families.select(F.col("parent").alias("node"), "n_children")
    tree = tree.join(children, "node", "left").fillna(0, ["n_children"])
    weights = tree.select("node", (F.col("n_children") == 0).cast("long").alias("leaf"),
                          ((F.col("n_convs") - 1) * F.col("bytes")).alias("saving"))
    enters = F.col("arc") % 2 == 0
    arcs = (places.withColumn("node", F.shiftright("arc", 1)).join(weights, "node")
            .select("node", "place", *(F.when(enters, F.col(c)).otherwise(0).alias(c) for c in ("leaf", "saving"))))
    sums = totals_before(arcs, [], F.shiftright("place", 14), ["place"],
                         leaves=(F.sum, "leaf", add), saved=(F.sum, "saving", add))
    below = sums.groupBy("node").agg((F.max("leaves") - F.min("leaves")).alias("n_leaves"),
                                     (F.max("saved") - F.min("saved")).alias("saved_tokens"))
    return (tree.join(below, "node").join(_members_digest(last), NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
