"""Text quality from preference pairs: a Bradley-Terry model.

A text's worth is a weighted sum of surface features. Of two texts, the one
with the higher worth is preferred with the logistic probability of the
difference. The weights are learned from all pairs of a good and a bad labelled
text by logistic loss on the differences of their features. A quantile of the
labelled texts' worths, the share of bad ones among them, then becomes the
score 0.5.

Pairs are never listed. Texts of nearly equal worth meet the other texts with
nearly equal probabilities, so each step of the fit needs only the sums of the
features, and of their products, over narrow ranges of worth. Tasks sum all
labelled texts; the driver solves for eleven weights. Features and scores are
computed where the texts are, over whole texts.

Defined cases: null and empty texts have all counts zero and are scored like
any other. Null labels are ignored. If either label is missing, no pair
exists and every text scores 0.5. Rows with a repeated id are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.shingles import row_words
from barflow.session import cut_lineage

RANGE = 0.02           # width of the ranges of worth whose texts are summed
FARTHEST = 25.0        # worths beyond count as this when ranges are formed
FEW = 10_000           # values that the driver sorts to find one of a given rank
_KIND = np.zeros(256, dtype=np.uint8)
for _kind, _letters in enumerate((b"#*$%&<>@^~_=+", b"|", b"!?", b".,;:", b"0123456789",
                                  bytes(range(65, 91)), b" \t\n\v\f\r"), start=1):
    _KIND[list(_letters)] = _kind
N_FEATURES = 11
_UPPER = np.triu_indices(N_FEATURES)
_SUMS = ["n", *(f"s{k}" for k in range(N_FEATURES + len(_UPPER[0])))]


def features(column: pa.Array) -> np.ndarray:
    """Shares of kinds of characters and of repeated words, and mean lengths, per text."""
    rows = []
    for text, words in row_words(column):
        shares = np.bincount(_KIND[text], minlength=8)[1:] / max(1, len(text))
        n = max(1, len(words))
        again = np.count_nonzero(words[1:] == words[:-1]) / n
        fresh = len(np.unique(words)) / n
        rows.append([*np.sqrt(shares), np.sqrt(again), fresh, np.log1p(len(words)), len(text) / n])
    out = np.array(rows, dtype=np.float64).reshape(-1, N_FEATURES)
    out[:, -1] = np.log1p(out[:, -1])
    return out


@dataclass
class Ranking:
    """Weights of the features after centring and scaling, and the worth that scores 0.5."""
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def worth(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) / self.scale) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.worth(x) - self.threshold, -50, 50)))


def _range_sums(table: DataFrame, model: Ranking) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the good and the bad texts in each range of worth.

    A row holds the number of texts, the sums of their scaled features and
    those of the products of each two features.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = (_matrix(batch.column(0)) - model.centre) / model.scale
            place = np.floor(np.clip(z @ model.weights, -FARTHEST, FARTHEST) / RANGE).astype(np.int64)
            good = batch.column(1).to_numpy(zero_copy_only=False)
            keys, row = np.unique(2 * place + good, return_inverse=True)
            values = np.column_stack([np.ones(len(z)), z, z[:, _UPPER[0]] * z[:, _UPPER[1]]])
            sums = [np.bincount(row, column, len(keys)) for column in values.T]
            yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, sums)], ["key", *_SUMS])

    parts = table.select("features", "good").mapInArrow(add, ", ".join(["key long", *(f"{c} double" for c in _SUMS)]))
    rows = parts.groupBy("key").agg(*(F.sum(c).alias(c) for c in _SUMS)).toArrow().sort_by("key")
    good = rows["key"].to_numpy() % 2 == 1
    sums = np.column_stack([rows[c].to_numpy() for c in _SUMS])
    return sums[good], sums[~good]


def _products(sums: np.ndarray) -> np.ndarray:
    """The symmetric matrix whose upper half ends a row of sums."""
    out = np.zeros((N_FEATURES, N_FEATURES))
    out[_UPPER] = sums[1 + N_FEATURES:]
    return out + out.T - np.diag(out.diagonal())


def _step(good: np.ndarray, bad: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Newton step of the loss over all pairs of a good and a bad text."""
    n_good, n_bad, x_good, x_bad = good[:, 0], bad[:, 0], good[:, 1:1 + N_FEATURES], bad[:, 1:1 + N_FEATURES]
    ahead = (x_good @ weights / n_good)[:, None] - x_bad @ weights / n_bad
    p = 1 / (1 + np.exp(-np.clip(ahead, -50, 50)))
    pairs, spread = n_good.sum() * n_bad.sum(), p * (1 - p)
    slope = ((1 - p) @ n_bad @ x_good - n_good @ (1 - p) @ x_bad) / pairs - penalty * weights
    cross = x_good.T @ spread @ x_bad
    curve = (_products(spread @ n_bad @ good) + _products(n_good @ spread @ bad) - cross - cross.T) / pairs
    return np.linalg.solve(curve + penalty * np.eye(N_FEATURES), slope)


def _of_rank(rows: DataFrame, column: str, rank: int) -> float:
    """The value that ``rank`` others precede in ascending order.

    Counts in a thousand ranges show which one holds it, until few values are left.
    """
    n, low, high = rows.agg(F.count(column), F.min(column), F.max(column)).first()
    while n > FEW and low < high:
        place = F.least(F.floor((F.col(column) - low) / ((high - low) / 1000)), F.lit(999))
        for _, n, low, high in (rows.groupBy(place.alias("place"))
                                .agg(F.count(column), F.min(column), F.max(column)).orderBy("place").collect()):
            if rank < n:
                break
            rank -= n
        rows = rows.where(F.col(column).between(low, high))
    return low if low == high else sorted(r[0] for r in rows.select(column).collect())[rank]


def fit_ranking(table: DataFrame, penalty: float = 1e-3) -> Ranking:
    """Fit weights by Newton's method on all rows of ``features`` and ``good``."""
    model = Ranking(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES))
    each = [F.col("features")[k] for k in range(N_FEATURES)]
    n, n_bad, *moments = table.agg(F.count("*"), F.count_if(~F.col("good")), *map(F.avg, each),
                                   *map(F.stddev_pop, each)).first()
    if n_bad in (0, n):
        return model
    model.centre, model.scale = np.array(moments[:N_FEATURES]), np.array(moments[N_FEATURES:]) + 1e-9
    for _ in range(50):
        step = _step(*_range_sums(table, model), model.weights, penalty)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-3:  # the next one would be about its square
            break

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.worth(_matrix(batch.column(0))))], ["worth"])

    worths = cut_lineage(table.select("features").mapInArrow(judge, "worth double"))
    # The quantile lies between the last bad and the first good rank.
    model.threshold = (_of_rank(worths, "worth", n_bad - 1) + _of_rank(worths, "worth", n_bad)) / 2
    return model


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, N_FEATURES)


def _with_features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = features(batch.column(1))
            rows = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), N_FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), rows.cast(pa.list_(pa.float64()))], ["doc_id", "features"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
            .mapInArrow(compute, "doc_id long, features array<double>"))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> Ranking:
    """Fit on all labelled texts.

    Labels join the features, not the texts, so no text is moved.
    """
    known = (labels.where(F.col(label_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("doc_id"),
                     (F.col(label_col).cast("double") > 0.5).alias("good")))
    table = _with_features(docs, id_col, text_col).join(known, "doc_id").select("features", "good")
    return fit_ranking(cut_lineage(table))


def score_quality(docs: DataFrame, model: Ranking, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(features(batch.column(1))))],
                ["doc_id", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
            .mapInArrow(score, "doc_id long, score double"))
