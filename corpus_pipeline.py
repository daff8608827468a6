"""Turns a table of documents into packed training sequences.

Five stages, in order: drop documents without a recognisable language, keep
one document of each near-duplicate group, mask secrets, mix the sources to
their target weights, pack the tokens into sequences. Each stage is written
before the next one reads it, so a lost executor costs no earlier stage.

Rows whose columns are null take part like others; see the operators for what
each makes of null and empty texts. Documents with a null id are kept as they
are by the first two stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.mixing import repeat_texts
from barflow.llm.near_text import near_duplicates
from barflow.llm.packing import pack_sequences
from barflow.llm.queries import SEQUENCE_LENGTH, languages_of, tokenizer_path
from barflow.llm.secrets import mask_secrets
from barflow.session import cut_lineage
from barflow.sources.tables import read_table


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Documents less those that a verdict does not keep."""
    rejected = cut_lineage(verdicts.where(~F.col("kept")).select("doc_id").distinct())
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return _without(docs, languages_of(docs, read_table(spark, sf_dir, "pages")))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return _without(docs, near_duplicates(docs))


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeat_texts(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of a fixed length."""
    return pack_sequences(docs, tokenizer_path(), SEQUENCE_LENGTH)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", distinct_texts),
    ("secret masking", masked_secrets),
    ("source mixing", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
