"""Aligned tokenizers against a plain comparison of byte ranges."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barflow.llm import alignment
from barflow.llm.alignment import Alignment, align_tokenizers, gallop
from barflow.llm.tokens import byte_letters
from tests.llm.texts import documents, odd_texts

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@given(st.sets(st.integers(0, 3000)), st.sets(st.integers(0, 3000)))
def test_gallop_counts_smaller_values(a, b):
    a, b = np.array(sorted(a), dtype=np.int64), np.array(sorted(b), dtype=np.int64)
    assert (gallop(a, b) == np.searchsorted(b, a)).all()


@given(st.sets(st.integers(1, 40)), st.sets(st.integers(1, 40)))
def test_links_are_overlaps(a, b):
    a, b = (np.array(sorted(s | {41}), dtype=np.int64) for s in (a, b))
    found = Alignment(a, b)
    spans = [list(zip([0, *e], e)) for e in (a, b)]
    want = {(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e}
    assert sorted(zip(found.link_a.tolist(), found.link_b.tolist())) == sorted(want)
    assert set(a[found.cut_a]) == set(b[found.cut_b]) == set(a) & set(b)


def plain(texts):
    own, pieces, letters = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES), byte_letters()
    own.encode_special_tokens = True

    def tokens(text):
        a = [(i, bytes(letters[c] for c in own.id_to_token(i))) for i in own.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        whole = (" " + text).encode()
        return (a, b) if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])

    rows, links, weights = [], [], Counter()
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        groups, here, ia, ib, at, bt = [], [], 0, 0, 0, 0
        ga, gb = [], []
        while ia < len(a) or ib < len(b):
            if at <= bt:
                ga.append(a[ia][0]); start, at = at, at + len(a[ia][1]); ia += 1
            else:
                gb.append(b[ib][0]); start, bt = bt, bt + len(b[ib][1]); ib += 1
            if at == bt:
                groups.append(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)))
                ga, gb = [], []
        ends = [np.cumsum([len(t) for _, t in side]) for side in (a, b)]
        j = 0
        for i, end in enumerate(ends[0]):
            while True:
                here.append((a[i][0], b[j][0]))
                if ends[1][j] >= end:
                    j += ends[1][j] == end
                    break
                j += 1
        weights.update(here)
        links.append(here)
        text = ";".join(groups)
        rows.append((len(a), len(b), len(groups), len(here), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    best = {}
    for (_, b), n in weights.items():
        best[b] = max(best.get(b, 0), n)
    return [(k, *row, sum(weights[p] == best[p[1]] for p in here), sum(weights[p] for p in here))
            for k, (row, here) in enumerate(zip(rows, links))]


def test_alignment_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(alignment, "LETTERS", 2_000)
    monkeypatch.setattr(alignment, "CHUNK_LINKS", 500)
    texts = odd_texts() + ["a<|endoftext|>b </s> <unk>", "keeps ▁ not", "naïve 漢字 \x00 \U0001F600\n\n  x", " lead", "a b c " * 50]
    texts += [f"tokens of number {k}, unaligned" for k in range(40)]
    rows = align_tokenizers(documents(spark, texts), BYTES, PIECES, with_groups=True).orderBy("doc_id").collect()
    got = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in rows]
    assert got == plain(texts)
    assert all(r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "") for r in rows)


def test_no_texts(spark):
    assert not align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), BYTES, PIECES).count()
    rows = align_tokenizers(documents(spark, [None, ""]), BYTES, PIECES).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0, "", 0, 0)] * 2
