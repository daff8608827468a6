"""Whole-table runs of the training-data operators.

Each function takes the session and the folder of the tables, applies one
operator to all rows of ``documents`` or ``embeddings`` and returns one row
per document, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.alignment import align_tokenizers
from barflow.llm.exact_text import exact_duplicates
from barflow.llm.language import identify_languages
from barflow.llm.licenses import scan_licenses
from barflow.llm.mixing import mix_sources
from barflow.llm.near_text import near_duplicates
from barflow.llm.near_vectors import near_vectors
from barflow.llm.packing import pack_sequences
from barflow.llm.quality_rules import clean_lines
from barflow.llm.ranking import learn_quality, score_quality
from barflow.llm.secrets import KINDS, find_secrets, spans_text
from barflow.llm.sharding import shard_texts
from barflow.sources.tables import read_table

SHARDS = 8
SEQUENCE_LENGTH = 1024


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return clean_lines(read_table(spark, tables_dir, "documents")).drop("clean_text")


def page_addresses(pages: DataFrame) -> DataFrame:
    """What the page of a document says about it: language, host and address suffix.

    The number that ends an address's path is the document's id. Of several
    pages of one document, the first by id counts.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1))
    found = pages.select(
        F.regexp_extract("url", r"/(\d{1,18})(?:\.html?|/)?(?:[?#].*)?$", 1).try_cast("long").alias("doc_id"), "page_id",
        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1)), F.lit("")).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"))
    first = F.min_by(F.struct("declared", "host"), "page_id")
    return (found.where("doc_id IS NOT NULL").groupBy("doc_id").agg(first.alias("page"))
            .select("doc_id", "page.*", F.substring_index("page.host", ".", -1).alias("suffix")))


def languages_of(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Language of every document, from its text, its page's markup and its address.

    A document without a page brings its own declared language, and its
    source stands for the host.
    """
    about = (docs.select("doc_id", "lang", "source").join(page_addresses(pages), "doc_id", "left")
             .select("doc_id", F.coalesce("declared", "lang").alias("declared"),
                     F.coalesce("host", "source").alias("host"), "suffix"))
    return identify_languages(docs.select("doc_id", "text"), about)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document."""
    return languages_of(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "pages"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    first = F.transform("phrases", lambda p: p["first"])
    base = F.array_distinct(F.transform("phrases", lambda p: p["label"]))
    every = F.array_union(base, F.transform("spans", lambda s: s["label"]))
    share = F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(every), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(share, F.lit(1.0))).alias("score"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in the training sequences."""
    pieces = pack_sequences(read_table(spark, tables_dir, "documents"), tokenizer_path(), SEQUENCE_LENGTH)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes."""
    placed = shard_texts(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _spans_of(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known kinds, and all places."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    count = [_spans_of(k).alias(f"n_{KINDS[k]}") for k in range(3)]
    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", *count, F.sha2(spans_text(known).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4, threshold=0.8)


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings by cosine."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.9)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts are identical but for white space."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and links between the tokens of two tokenizers in every document."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"), tokenizer_path(),
                            tokenizer_path("piece_bpe_32k.model"))
