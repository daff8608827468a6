"""Language of texts by fusing evidence from the text, its markup and its address.

Bayes' rule combines, for every text:

* the likelihood of the text's letter trigrams in each language,
* the language its page declares, which is right with a known probability,
* a prior of its host. Host priors are smoothed towards the prior of the
  host's address suffix (``de``, ``org``), and these towards the overall one.
  All of them come from grouped sums over the texts' own likelihoods; a text
  does not count towards its own host's prior.

A flat model stands for text in no known language. A text is rejected if that
model wins, if no language reaches half of the probability, or if the text has
no letters.

The trigram model is fitted on a bounded number of texts with a declared
language; everything else covers all texts in full.

Defined cases: null and empty texts have no letters and are rejected, with a
null language. A null declaration, host or suffix adds no evidence. Without
any declared language no model exists, and every text is rejected. Rows with
a repeated id are judged each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.shingles import utf8_rows
from barflow.session import cut_lineage, stored_result

FITTED = 8_000         # most texts that the trigram model is fitted on
BUCKETS = 1 << 16
TEMPER = 3.0           # neighbouring trigrams share letters, so their evidence is divided
TRUST = 0.9            # probability that a declared language is right
SMOOTHING = 10.0       # texts that a parent's prior counts for

_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _trigrams(text: np.ndarray) -> np.ndarray:
    """Bucket of each three neighbouring bytes that hold a letter."""
    v = _LETTERS[text]
    if len(v) < 3:
        v = np.concatenate([v, np.full(3 - len(v), 32, np.uint32)])
    packed = (v[:-2] << np.uint32(16)) | (v[1:-1] << np.uint32(8)) | v[2:]
    packed = packed[packed != 0x202020]
    return (packed * np.uint32(2654435761)) >> np.uint32(16)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def fit_trigrams(docs: DataFrame, about: DataFrame, fitted: int = FITTED) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each trigram bucket in each, from declared texts."""
    drawn = (about.where(F.col("declared").isNotNull()).select("doc_id", "declared")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fitted).collect())
    known = dict(map(tuple, drawn))
    names = sorted(set(known.values()))
    place = {doc: names.index(name) for doc, name in known.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), BUCKETS), dtype=np.int64)
        for batch in batches:
            values, bounds = utf8_rows(batch.column(1))
            for k, doc in enumerate(batch.column(0).to_pylist()):
                sums[place[doc]] += np.bincount(_trigrams(values[bounds[k]:bounds[k + 1]]), minlength=BUCKETS)
        name, bucket = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(bucket), pa.array(sums[name, bucket])],
                                         ["name", "bucket", "n"])

    ids = docs.sparkSession.createDataFrame([(d,) for d in known], "doc_id long")
    found = (_texts(docs).join(F.broadcast(ids), "doc_id", "left_semi")
             .mapInArrow(count, "name long, bucket long, n long")
             .groupBy("name", "bucket").agg(F.sum("n").alias("n")).toArrow())
    sums = np.full((len(names), BUCKETS), 0.1)
    sums[found["name"].to_numpy(), found["bucket"].to_numpy()] += found["n"].to_numpy()
    return names, np.log(sums / sums.sum(axis=1, keepdims=True))


def _evidence(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Log-likelihood of each whole text in each language, and last in none; null without letters."""
    flat = np.full((1, BUCKETS), -np.log(BUCKETS))
    table = np.ascontiguousarray(np.concatenate([model, flat]).T.astype(np.float32))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = utf8_rows(batch.column(1))
            rows = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                total, seen = np.zeros(shared.value.shape[1]), 0
                for at in range(a, b, 1 << 18):  # trigrams across two parts belong to the first
                    found = _trigrams(values[at:min(b, at + (1 << 18) + 2)])
                    total += shared.value[found].sum(axis=0, dtype=np.float64)
                    seen += len(found)
                rows.append(((total - total.max()) / TEMPER).tolist() if seen else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "evidence"])

    return _texts(docs).mapInArrow(run, "doc_id long, evidence array<double>")


def _shares(logs: list) -> list:
    """Probabilities from log columns."""
    top = F.greatest(*logs)
    parts = [F.exp(x - top) for x in logs]
    return [p / sum(parts[1:], parts[0]) for p in parts]


@stored_result
def identify_languages(docs: DataFrame, about: DataFrame, fitted: int = FITTED) -> DataFrame:
    """``doc_id``, ``language``, ``confidence`` and ``kept`` of every text.

    ``docs`` has ``doc_id`` and ``text``. ``about`` tells of a ``doc_id``, once is enough, ``declared`` (language), ``host`` and ``suffix`` (the
    last part of the host's address), any of which may be null.
    """
    about = cut_lineage(about.select(F.col("doc_id").cast("long").alias("doc_id"), "declared", "host", "suffix")
                        .dropDuplicates(["doc_id"]))
    names, model = fit_trigrams(docs, about, fitted)
    if not names:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(None).cast("string").alias("language"),
                           F.lit(0.0).alias("confidence"), F.lit(False).alias("kept"))
    all_names = [*names, None]
    own = [f"own_{k}" for k in range(len(all_names))]
    found = cut_lineage(_evidence(docs, model))
    rows = found.where("evidence IS NOT NULL").join(about, "doc_id", "left")
    logs = [F.col("evidence")[k] for k in range(len(own))]
    rows = cut_lineage(rows.select("*", *(s.alias(c) for s, c in zip(_shares(logs), own))))

    sums = [F.sum(c).alias(c.replace("own", "host")) for c in own]
    hosts = rows.groupBy("host", "suffix").agg(F.count("*").alias("host_n"), *sums)
    suffixes = hosts.groupBy("suffix").agg(
        F.sum("host_n").alias("suffix_n"),
        *(F.sum(c.replace("own", "host")).alias(c.replace("own", "suffix")) for c in own))
    total = suffixes.agg(F.sum("suffix_n"), *(F.sum(c.replace("own", "suffix")) for c in own)).first()
    if not total[0]:
        total = [1, *([1 / len(own)] * len(own))]
    for k in range(len(own)):
        overall = (total[k + 1] + 1) / (total[0] + len(own))
        suffixes = suffixes.withColumn(f"prior_{k}", F.when(F.col("suffix").isNull(), overall).otherwise(
            (F.col(f"suffix_{k}") + SMOOTHING * overall) / (F.col("suffix_n") + SMOOTHING)))
    priors = suffixes.select(F.col("suffix").alias("of"), *(f"prior_{k}" for k in range(len(own))))
    hosts = hosts.join(priors, F.col("suffix").eqNullSafe(F.col("of"))).drop("of")
    hosts = hosts.select(F.col("host").alias("at"), F.col("suffix").alias("of"), *hosts.columns[2:])

    joined = rows.join(hosts, F.col("host").eqNullSafe(F.col("at")) & F.col("suffix").eqNullSafe(F.col("of")))
    fused = []
    for k, name in enumerate(all_names):
        prior = F.when(F.col("host").isNull(), F.col(f"prior_{k}")).otherwise(
            (F.col(f"host_{k}") - F.col(own[k]) + SMOOTHING * F.col(f"prior_{k}"))
            / (F.col("host_n") - 1 + SMOOTHING))
        said = F.when(~F.col("declared").isin(names) | F.col("declared").isNull(), 1.0).when(
            F.col("declared") == F.lit(name), TRUST).otherwise((1 - TRUST) / len(names))
        fused.append(F.col("evidence")[k] + F.log(F.greatest(prior, F.lit(1e-9))) + F.log(said))
    shares = F.array(*_shares(fused))
    best = F.array_max("shares")
    judged = (joined.select("doc_id", shares.alias("shares"))
              .select("doc_id", best.alias("confidence"),
                      F.get(F.array(*(F.lit(n).cast("string") for n in all_names)),
                            F.array_position("shares", best).cast("int") - 1).alias("language")))
    return (judged.unionByName(found.where("evidence IS NULL").select("doc_id"), allowMissingColumns=True)
            .select("doc_id", "language", F.coalesce("confidence", F.lit(0.0)).alias("confidence"),
                    F.coalesce(F.col("language").isNotNull() & (F.col("confidence") >= 0.5),
                               F.lit(False)).alias("kept")))
