"""Near-duplicate texts and vectors against all-pairs comparison."""

import random

import numpy as np
import pytest

from barflow.llm.components import connected_components
from barflow.llm.near_text import near_duplicates
from barflow.llm.near_vectors import near_vectors
from tests.llm.texts import documents, odd_texts, sentence


def smallest_reachable(n, links):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = "".join(rng.choices("klmnop", k=5))
    return " ".join(words)


@pytest.mark.parametrize("width", [4, 5])
def test_texts_equal_brute_force(spark, width):
    rng = random.Random(width)
    texts = odd_texts() + ["a b", "A  b", "b a", "a b"]
    for _ in range(6):  # families of copies with a few words changed, around the threshold
        base = sentence(rng, rng.choice([30, 150, 400])).split()
        texts += [edited(rng, base, rng.randint(0, max(1, len(base) // 25))) for _ in range(15)]
    passage = sentence(rng, 60)
    texts += [sentence(rng, 80) + " " + passage for _ in range(20)]
    sets = [shingles(t, width) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    rows = near_duplicates(documents(spark, texts), width).orderBy("doc_id").collect()
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    assert [r.component_id for r in rows] == smallest_reachable(len(texts), links)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_no_texts(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_paths_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(100, 101), (7, 7), (200, 201)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == (
        {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200})


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 24))
    rows = [c + 0.12 * rng.standard_normal(24) for c in centres for _ in range(12)]
    rows = [r.astype(np.float32).tolist() for r in rows]
    rows += [rows[0], rows[0], [3 * x for x in rows[5]]]
    odd = [None, [], [0.0] * 24, [None] + rows[0][1:], [float("nan")] + rows[0][1:], [float("inf")] + rows[0][1:], rows[0][:5]]
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<float>, rows int")
    got = near_vectors(df).orderBy("vec_id").collect()
    x = np.array(rows, dtype=np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    links = list(zip(*np.nonzero(near)))
    found, want = sum(r.n_links for r in got), int(near.sum())
    assert 0.97 * want <= found <= want
    assert [r.component_id for r in got] == smallest_reachable(len(rows) + len(odd), links)
    assert all(r.n_links == 0 and r.kept for r in got[len(rows):])


def test_near_vectors_of_several_lengths(spark):
    rows = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.01], [1.0] * 8, [1.0] * 7 + [1.01], [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = near_vectors(df).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in got] == [(1, 0), (1, 0), (1, 2), (1, 2), (0, 4)]


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    from barflow.llm import near_vectors as module
    monkeypatch.setattr(module, "BLOCK", 16)
    rng = np.random.default_rng(2)
    rows = (np.ones(8) + 0.02 * rng.standard_normal((100, 8))).tolist()
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = near_vectors(df).collect()
    assert all(r.n_links == 99 and r.component_id == 0 for r in got)
    assert near_vectors(df.limit(0)).count() == 0


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    from barflow.llm import near_text as module
    monkeypatch.setattr(module, "BLOCK", 8)
    rng = random.Random(3)
    base = sentence(rng, 300).split()
    texts = [edited(rng, base, k) for k in (2, 9) for _ in range(40)]  # close copies, and some around the threshold
    sets = [shingles(t, 5) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i)
             if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    rows = near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == smallest_reachable(len(texts), links)


def test_texts_below_the_threshold_cost_a_row_each(spark):
    """A dense group without links leaves its block as members, not as pairs."""
    from barflow.llm import near_text as module
    rng = random.Random(4)
    base = sentence(rng, 400).split()
    docs = documents(spark, [edited(rng, base, 12) for _ in range(60)])
    sketched = module.sketch_texts(docs, 5)
    shared = spark.createDataFrame([(1, i, 1, 0) for i in range(60)], "value long, doc_id long, blocks long, head long")
    found = module._candidates(module._within_blocks(shared), shared, sketched, 0.8)
    assert 0 < found.count() <= 60
