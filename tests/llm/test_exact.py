"""Exact duplicates against a plain search, and the coding of fingerprints."""

import hashlib
import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from barflow.llm import exact_text
from barflow.llm.exact_text import exact_duplicates, golomb_decode, golomb_encode
from tests.llm.texts import documents, odd_texts, sentence


@given(st.lists(st.integers(0, 1 << 47), min_size=1, max_size=60))
def test_coded_gaps_read_back(gaps):
    gaps = np.array(gaps)
    low, unary, rest = golomb_encode(gaps)
    assert (golomb_decode(len(gaps), low, unary, rest) == gaps).all()


def plain(rows):
    """Expected rows of (id, text) pairs with distinct ids."""
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    out = []
    for bare, members in groups.items():
        keep = min(members)[1]
        out += [(i, keep, len(members), i == keep, hashlib.sha256(bare.encode()).hexdigest()) for _, i in members]
    return sorted(out)


def test_groups_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(exact_text, "OWNED", 40)  # several owners
    rng = random.Random(3)
    texts = odd_texts() + [sentence(rng) for _ in range(60)]
    texts += [t.replace(" ", rng.choice(["", "  ", "\n"])) for t in texts[20:50]] + ["copy of one"] * 50
    texts += ["a b", "ab", "a b", "\x1c", "\x85"]  # white space of other kinds stays
    got = exact_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == plain(enumerate(texts))


def test_fingerprints_that_collide_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_text, "BITS", 8)
    texts = [f"text {k % 300}" for k in range(350)]
    got = exact_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, got)) == plain(enumerate(texts))


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "c"), (None, "ab "), (None, "d"), (None, "d"), (2, "d")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in got) == [
        ("1", 1, 1, True), ("1", 1, 3, False), ("1", 1, 3, True), ("2", 2, 3, True),
        ("None", 1, 3, False), ("None", 2, 3, False), ("None", 2, 3, False)]
    assert not exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count()
