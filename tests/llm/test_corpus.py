"""Languages, quality ranking, mixing, shards, packing and the pipeline."""

import math
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barflow.llm import queries
from barflow.llm.language import identify_languages
from barflow.llm.mixing import balance, capped_targets, mix_sources, repeat_texts
from barflow.llm.packing import pack_sequences
from barflow.llm.ranking import N_FEATURES, fit_ranking, learn_quality, score_quality
from barflow.llm.sharding import least_cuts, shard_texts, write_shards
from barflow.llm.tokens import encoder, read_tokenizer
from tests.llm.texts import documents, odd_texts, sentence

SYLLABLES = {"aa": "ka ro mi tu ne".split(), "bb": "sch ung heit ber zwo".split(), "cc": "eau oui ent que lle".split()}


def prose(rng, language, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(words)) + "."


def test_languages_from_text_declaration_and_host(spark):
    rng = random.Random(1)
    names = [rng.choice(list(SYLLABLES)) for _ in range(150)]
    texts = [prose(rng, n) for n in names] + ["", None, "12 34 !!", "ℵℶℷ " * 40]
    docs = documents(spark, texts)
    about = spark.createDataFrame(
        [(i, n if i % 3 else None, f"host{n}.{n}" if i % 2 else None, n if i % 2 else None)
         for i, n in enumerate([*names, None, None, None, None])], "doc_id long, declared string, host string, suffix string")
    rows = identify_languages(docs, about).orderBy("doc_id").collect()
    assert [r.language for r in rows[:150]] == names and all(r.kept for r in rows[:150])
    assert not any(r.kept for r in rows[150:]) and all(r.language is None for r in rows[150:])
    silent = about.withColumn("declared", F.lit(None).cast("string"))
    assert not identify_languages(docs, silent).where("kept").count()


def test_wrong_declaration_is_overruled_by_a_long_text(spark):
    rng = random.Random(2)
    names = ["aa", "bb"] * 30
    about = spark.createDataFrame([(i, "bb" if i == 0 else n, None, None) for i, n in enumerate(names)],
                                  "doc_id long, declared string, host string, suffix string")
    docs = documents(spark, [prose(rng, n, 60) for n in names])
    assert identify_languages(docs, about).where("doc_id = 0").first().language == "aa"


def test_quality_on_held_out_texts(spark):
    rng = random.Random(3)
    good = [i % 3 > 0 for i in range(300)]
    texts = [sentence(rng, 60) if g else " | ".join(sentence(rng, 2) + "###" for _ in range(30)) for g in good]
    docs = documents(spark, texts + odd_texts())
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    model = learn_quality(docs, labels.where("doc_id < 150"))
    rows = score_quality(docs, model).orderBy("doc_id").collect()
    assert np.mean([(r.score >= 0.5) == g for r, g in zip(rows[150:300], good[150:])]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    one = learn_quality(docs, labels.where("quality = 1"))
    assert {r.score for r in score_quality(docs, one).collect()} == {0.5}


def test_quality_is_learned_from_all_pairs(spark):
    rng = np.random.default_rng(5)
    good = rng.random(30_000) < 0.6
    x = rng.normal(size=(len(good), N_FEATURES)) + 0.4 * good[:, None] * (np.arange(N_FEATURES) % 3)
    table = spark.createDataFrame(pd.DataFrame({"features": list(x), "good": good}))
    few = table.limit(600).toPandas()
    part, labels = np.stack(few["features"]), few["good"].to_numpy()
    model = fit_ranking(spark.createDataFrame(few))
    z = (part - model.centre) / model.scale
    ahead = (z[labels][:, None] - z[~labels]).reshape(-1, N_FEATURES)  # every pair
    slope = (ahead / (1 + np.exp(ahead @ model.weights))[:, None]).mean(0) - 1e-3 * model.weights
    assert np.abs(slope).max() < 1e-4
    model = fit_ranking(table)
    np.testing.assert_allclose(model.centre, x.mean(0), atol=1e-9)
    worth = np.sort(model.worth(x))
    assert worth[(~good).sum() - 1] <= model.threshold <= worth[(~good).sum()]


def test_targets_stop_at_the_cap():
    got = capped_targets({"a": 10, "b": 100, None: 0}, {"a": 5, "b": 2, None: 1}, 165, 2)
    assert got == {"a": 20, "b": 145, None: 0}


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(4)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(600)]
    docs = documents(spark, [sentence(rng, rng.randint(1, 200)) for _ in sources], source=sources)
    first, again = (mix_sources(d).toPandas().sort_values("doc_id", ignore_index=True) for d in (docs, docs.repartition(7)))
    pd.testing.assert_frame_equal(first, again)
    taken = (first["copies"] * first["size"]).groupby(first["source"].fillna("-")).sum()
    target = first.groupby(first["source"].fillna("-"))["target"].max()
    assert (abs(taken - target) <= 0.01 * target + 5).all() and first["copies"].between(0, 2).all()
    assert mix_sources(documents(spark, odd_texts(), source=[None] * 10)).count() == 10
    assert mix_sources(documents(spark, [], source=[])).count() == 0


def test_rates_depend_on_size_and_match_a_dense_solution(spark):
    rng = random.Random(11)
    sizes = [rng.randint(1, 400) for _ in range(500)]
    rows = spark.createDataFrame([("a", s, 1) for s in sizes] + [("b", s, 1) for s in sizes], "source string, size long, texts long")
    targets = {"a": 0.4 * sum(sizes), "b": 1.7 * sum(sizes)}
    duals = balance(rows, targets, 2)
    for source, target in targets.items():
        low, high = -1.0, 1.0
        for _ in range(200):
            middle = (low + high) / 2
            words = sum(s * min(2.0, math.exp(min(1.0, middle * s))) for s in sizes)
            low, high = (middle, high) if words < target else (low, middle)
        assert duals[source] == pytest.approx(low, rel=1e-4)


def test_repeated_rows_keep_all_columns(spark):
    rng = random.Random(12)
    texts = [None, ""] + [sentence(rng, rng.randint(1, 90)) for _ in range(200)]
    docs = documents(spark, texts, source=["a"] * 202, copies=["7"] * 202, copy=["y"] * 202, size=["z"] * 202)
    docs = docs.unionByName(docs.where("doc_id < 20")).withColumn("doc_id", F.when(F.col("doc_id") != 5, F.col("doc_id")))
    mixed = repeat_texts(docs)
    assert mixed.columns == docs.columns
    words = sum(len((r.text or "").split()) for r in docs.collect())
    rows = mixed.collect()
    assert abs(sum(len((r.text or "").split()) for r in rows) - 1.5 * words) < 100
    assert {(r.copies, r.copy, r.size) for r in rows} == {("7", "y", "z")} and any(r.doc_id is None for r in rows)


def fits(sizes, capacity, shards):
    at, used = 0, 1
    for s in sizes:
        if s > capacity:
            return False
        used, at = (used, at + s) if at + s <= capacity else (used + 1, s)
    return used <= shards


@pytest.mark.parametrize("seed", range(4))
def test_capacity_is_the_least_feasible(spark, seed):
    rng = random.Random(seed)
    keys = sorted(rng.randrange(-2 ** 63, 2 ** 63) for _ in range(60))
    keys = [keys[0] + i for i in range(20)] + keys[20:]  # neighbours that only the last bits tell apart
    rows = [(k, rng.choice([1, 5, 40, 300])) for k in keys for _ in range(rng.randint(1, 3))]
    cuts, capacity = least_cuts(spark.createDataFrame(rows, "key long, size long"), 4)
    groups = [sum(s for k, s in rows if k == key) for key in sorted(set(keys))]
    assert capacity == next(c for c in range(1, sum(groups) + 1) if fits(groups, c, 4))
    shards = [sum(k >= c for c in cuts) for k, _ in rows]
    assert max(sum(s for (_, s), x in zip(rows, shards) if x == n) for n in range(4)) <= capacity


def test_shards_keep_copies_together_and_slots_have_no_gap(spark, scratch):
    rng = random.Random(6)
    docs = documents(spark, odd_texts() + [sentence(rng, rng.randint(1, 9)) for _ in range(300)] + ["copy"] * 100)
    placed = shard_texts(docs, 3)
    rows = placed.toPandas()
    assert len(rows) == 410 and rows.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    assert shard_texts(documents(spark, []), 3).count() == 0
    write_shards(docs, placed, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").groupBy("shard").count().count() == rows["shard"].nunique()


def test_encoder_equals_the_files_own_library():
    path = queries.tokenizer_path()
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    fast = encoder(read_tokenizer(path))
    texts = [f"a{chr(c)}b  {chr(c)} {chr(c)}1" for c in [*range(0x250), 0x2028, 0x3000, 0xFEFF, 0x1F600]]
    for text in [*texts, "x<|endoftext|>y", "I'll we'RE 12345 \n\n  z", "漢字かな"]:
        assert fast.encode(text, disallowed_special=()) == own.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("length,windows", [(64, 2), (1024, 16)])
def test_packing_round_trip(spark, length, windows):
    rng = random.Random(7)
    texts = odd_texts() + [sentence(rng, rng.randint(1, 90)) for _ in range(200)]
    texts += ["a<|endoftext|>b", "a" + " " * 2_000_000 + "b\n"]
    path = queries.tokenizer_path()
    pieces = pack_sequences(documents(spark, texts), path, length, windows).toPandas()
    own, library = {}, Tokenizer.from_file(path)
    for doc, group in pieces.sort_values("start").groupby("doc_id"):
        assert (group["start"] == group["length"].cumsum() - group["length"]).all()
        own[doc] = np.concatenate([np.frombuffer(x, "<u4") for x in group["ids"]]).tolist()
    assert own == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    assert own[len(texts) - 2] == [64, 50256, 65, 0]
    by = pieces.sort_values("offset").groupby("sequence_id")
    assert all((g["offset"] == g["length"].cumsum() - g["length"]).all() for _, g in by)
    assert (by["length"].sum() <= length).all() and (by["length"].sum() < length).sum() <= 1
    assert pack_sequences(documents(spark, []), path).count() == 0


def test_repeated_ids_are_judged_each(spark):
    rng = random.Random(13)
    texts = [prose(rng, rng.choice(["aa", "bb"])) for _ in range(40)] + [None]
    docs = documents(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id") % 4))
    about = docs.select("doc_id", F.lit("aa").alias("declared"), F.lit("h").alias("host"), F.lit("s").alias("suffix"))
    assert identify_languages(docs, about).count() == 41


def test_pipeline_stages_take_effect(spark, scratch):
    rng = random.Random(8)
    base = [prose(rng, "aa", 80) for _ in range(40)]
    texts = base + [base[0], base[1] + " end", None, "", "token=abcdef " + prose(rng, "aa", 80)]
    docs = documents(spark, texts, lang=["aa"] * 45, source=["s"] * 45).withColumn("n_chars", F.length("text").cast("long"))
    pages = [(1, "http://host.aa/1", "<html lang='aa'></html>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns, name
        docs = after
    rows = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(rows) == [*range(40), 44] and rows[44].startswith("[secret] ")
    assert corpus_pipeline.STAGES[4][1](spark, corpus_pipeline.STAGES[3][1](spark, docs, scratch), scratch).count() > 0


def test_whole_pipeline_over_odd_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_query_digests(spark, odd):
    ids = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for row in queries.balanced_shards(spark, odd).collect():
        data = (ids[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert os.path.basename(queries.tokenizer_path()) == "byte_bpe_50k.json"
    for query in (queries.cleaned_lines, queries.document_languages, queries.license_notices, queries.quality_scores,
                  queries.secret_spans, queries.source_mixture, queries.duplicate_texts):
        assert query(spark, odd).count() == len(ids)
