"""Near-duplicate embeddings: Euclidean p-stable hashing, exact cosine.

Vectors are scaled to length one and projected on random normal directions;
the projections are cut into steps of fixed width. A bucket is one
combination of steps, and each vector lies in one bucket of every table.
Vectors that share a bucket are compared exactly, in double precision.

At the default threshold of 0.9, a pair right at it is found with a
probability of 0.95 and a pair of cosine 0.97 with one above 0.9999; a link is
never reported below the threshold. Equal vectors are compared once and
counted as often as they occur. Buckets with many members are split into
blocks, and each two blocks are compared in a task of their own, so none is
cut short. A pair that meets in several tables counts in the first.

Defined cases: a vector that is null, empty or zero, or that holds a null or
non-finite component, is linked with nothing. Vectors of different lengths
are never linked. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.shingles import mix
from barflow.session import cut_lineage

TABLES, PROJECTIONS, STEP = 32, 12, 2.0
BLOCK = 512
GROUP_ROWS = 4096


def buckets(unit: np.ndarray, seed: int = 0) -> np.ndarray:
    """Bucket of each row of unit vectors in every table, as 32-bit integers."""
    draw = np.random.default_rng([seed, unit.shape[1]])
    directions = draw.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    shifts = draw.uniform(0, STEP, TABLES * PROJECTIONS)
    steps = np.floor((unit @ directions + shifts) / STEP).astype(np.int64).view(np.uint64)
    out = np.full((len(unit), TABLES), unit.shape[1], dtype=np.uint64)
    for k in range(PROJECTIONS):
        out = mix(out * np.uint64(31) + steps[:, k::PROJECTIONS])
    return out.astype(np.uint32).view(np.int32)


def _hashed(vectors: DataFrame) -> DataFrame:
    """Add each vector's buckets, and the vector itself as the bytes of unit doubles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1)
            flat, bounds = rows.values.to_numpy(), rows.offsets.to_numpy()
            size, found, units = np.diff(bounds), [None] * len(rows), [None] * len(rows)
            for n in np.unique(size):
                here = np.flatnonzero(size == n)
                unit = flat[bounds[here][:, None] + np.arange(n)]
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)  # no overflow in the squares
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                for k, b, u in zip(here, buckets(unit), unit):
                    found[k], units[k] = b, u.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(units, pa.binary()),
                 pa.array(found, pa.list_(pa.int32()))], ["vec_id", "rows", "unit", "buckets"])

    return vectors.mapInArrow(run, "vec_id long, rows long, unit binary, buckets array<int>")


def _linked(unit: np.ndarray, bucket: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that share a bucket and reach the threshold; rows are sorted by bucket."""
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(starts, append=len(bucket))
    found = []
    for at, n in zip(starts[sizes > 32], sizes[sizes > 32]):
        rows = unit[at:at + n]
        found.append(np.stack(np.nonzero(np.triu(rows @ rows.T >= threshold, 1))) + at)
    few = np.flatnonzero(np.repeat(sizes <= 32, sizes))
    for step in range(1, int(sizes[sizes <= 32].max(initial=1))):
        few = few[few + step < len(bucket)]
        few = few[bucket[few] == bucket[few + step]]
        near = few[np.einsum("ij,ij->i", unit[few], unit[few + step]) >= threshold]
        found.append(np.stack([near, near + step]))
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    return a, b


def _compare(cells: DataFrame, threshold: float) -> DataFrame:
    """Links inside each group: counts per vector, and edges that connect the same vectors.

    A row has ``a`` and ``n`` (vectors linked with a), or ``a`` and ``b`` (an edge).
    """
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("table", "ascending"), ("bucket", "ascending")])
        ids, rows = group["vec_id"].to_numpy(), group["rows"].to_numpy()
        unit = np.stack([np.frombuffer(u) for u in group["unit"].to_pylist()])
        found = np.array(group["buckets"].to_pylist(), dtype=np.int32)
        own, i, j, table, bucket = (group[c].to_numpy() for c in ("own", "i", "j", "table", "bucket"))
        a, b = _linked(unit, (table.astype(np.int64) << 32) + bucket, threshold)
        earlier = np.arange(TABLES) < table[a][:, None]
        new = ~((found[a] == found[b]) & earlier).any(axis=1) & ((i[0] == j[0]) | (own[a] != own[b]))
        a, b = a[new], b[new]
        count = np.bincount(a, rows[b], len(ids)) + np.bincount(b, rows[a], len(ids))
        some = np.flatnonzero(count)
        # Neighbours of a vector hang on the smallest of them: as connected, but few edges.
        a, b = np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])
        order = np.lexsort((a, b))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.diff(b, prepend=b[0] - 1)) if len(b) else b
        least = np.repeat(a[first], np.diff(first, append=len(b)))
        edges = np.unique(np.stack([np.r_[least, least], np.r_[b, a]]), axis=1)
        return pa.table({"a": np.r_[ids[some], edges[0]],
                         "b": pa.array([None] * len(some) + edges[1].tolist(), pa.int64()),
                         "n": pa.array(count[some].astype(np.int64).tolist() + [None] * len(edges[0]), pa.int64())})

    cells = cells.withColumn("length", F.length("unit"))  # only vectors of one length can be compared
    return cells.groupBy("length", "part", "i", "j").applyInArrow(run, "a long, b long, n long")


def near_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above
    sound = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    classes = (rows.where(sound).groupBy("v")
               .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("rows"))
               .select("vec_id", "v", "rows"))
    hashed = cut_lineage(_hashed(classes))

    # Small buckets share a group of some thousand rows; one in blocks has its own groups.
    groups = max(1, hashed.count() * TABLES // GROUP_ROWS)
    bucket = F.xxhash64("table", "bucket")
    part = F.when(F.col("blocks") > 1, bucket).otherwise(F.pmod(bucket, F.lit(groups)))
    entries = hashed.select("vec_id", F.posexplode("buckets").alias("table", "bucket"))
    shared = entries.groupBy("table", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    cells = (entries.join(shared, ["table", "bucket"])
             .withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("long"))
             .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("vec_id", "table", "bucket", "own", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j"), part.alias("part"))
             .join(hashed, "vec_id"))
    found = cut_lineage(_compare(cells, threshold))

    counts = found.where("n IS NOT NULL").groupBy(F.col("a").alias("leader")).agg(F.sum("n").alias("n"))
    labels = connected_components(found.where("b IS NOT NULL"), "a", "b")
    named = (classes.withColumnRenamed("vec_id", "leader").join(counts, "leader", "left")
             .join(labels.withColumnRenamed("node", "leader"), "leader", "left")
             .select("v", (F.col("rows") - 1 + F.coalesce("n", F.lit(0))).alias("n"),
                     F.coalesce("component", "leader").alias("component")))
    return (rows.withColumn("v", F.when(sound, F.col("v"))).join(named, "v", "left")
            .select("vec_id", F.coalesce("n", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
