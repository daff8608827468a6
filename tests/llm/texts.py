"""Built texts for the tests of the training-data operators."""

import random

from pyspark.sql import functions as F

# Names that the operators use for columns of their own.
CLASHING = ["words", "size", "spans", "bucket", "key", "value", "rows", "own", "component", "kept"]


def documents(spark, texts, **columns):
    """``doc_id`` from 0, ``text``, given columns, and others whose names may clash."""
    names = list(columns)
    rows = [(i, t, *(columns[n][i] for n in names)) for i, t in enumerate(texts)]
    schema = ", ".join(["doc_id long, text string", *(f"{n} string" for n in names)])
    df = spark.createDataFrame(rows, schema).repartition(3)
    return df.select("*", *(F.lit("x").alias(c) for c in CLASHING if c not in names))


def sentence(rng, words=12):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(words)) + "."


def odd_texts():
    """Null, empty, blank, repeated and very long texts among ordinary ones."""
    rng = random.Random(5)
    plain = "\n".join(sentence(rng) for _ in range(8))
    return [None, "", " \n\t ", plain, plain, "one", "é ü 漢字  ", "word " * 60_000, "x" * 300_000,
            "\n".join(sentence(rng) for _ in range(8))]
