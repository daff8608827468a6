"""Line-first cleaning of texts.

Rules look at one line at a time. A line fails if it is

* badly punctuated: symbols and exclamation marks make up a tenth of it,
* navigation: it holds bars or arrows, at least two and one for ten words,
* boilerplate: notices of web pages make up a tenth of its words, or it repeats
  an earlier line.

So a phrase or two do not cost a text that is stored as one long line.
Guillemets around a quotation are no arrows.

Failing lines are removed. A text that loses more than half of its characters
is rejected, as are texts that are too short or repeat themselves.

All of it is DataFrame expressions. Repeated three-word windows are found by
sorting their hashes with their places in the low bits; two different windows
of a text of n words are taken for equal with a probability below n**3 / 2**64.

Defined cases: a null text is an empty one; it has no words and is rejected.
Rows with a repeated id are judged each. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.columns import SPACE, computed, words_of

#: Phrases of notices that web pages carry beside their text.
BOILERPLATE = ("all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "enable javascript", "click here", "sign up for", "subscribe to our", "share this", "read more",
               "lorem ipsum")
WORD = r"[^\x20\x09-\x0D]+"
SEPARATOR = "[|»›•]"
#: A quotation in French or German guillemets, without bars inside.
QUOTED = "[«‹]([^«»‹›|•]*)[»›]|[»›]([^«»‹›|•]*)[«‹]"
MIN_SHARE = 0.1        # of a line's words, from which separators or phrases make it fail
MIN_WORDS = 50
MAX_REPEATED = 50      # per cent of the words that lie in repeated windows
MAX_LOST = 0.5         # share of the characters that failing lines may hold


def line_fails(line: Column) -> Column:
    marks = F.regexp_count(line, F.lit(r"[#*$%&<>!^~{}\\]"))
    least = MIN_SHARE * F.regexp_count(line, F.lit(WORD))
    separators = F.regexp_count(F.regexp_replace(line, QUOTED, "$1$2"), F.lit(SEPARATOR))
    notices = "(?i)" + "|".join(BOILERPLATE)
    phrases = F.array_join(F.regexp_extract_all(line, F.lit(notices), F.lit(0)), " ")
    return ((10 * marks >= F.length(line))
            | (line.rlike(f"{SEPARATOR}.*{SEPARATOR}") & (separators >= F.greatest(F.lit(2), least)))
            | (line.rlike(notices) & (F.regexp_count(phrases, F.lit(WORD)) >= least)))


def _repeated_places(df: DataFrame) -> DataFrame:
    """Add ``places``, the starts of three-word windows that occur more than once."""
    bits = F.ceil(F.log2(F.greatest(F.size("words"), F.lit(2)))).cast("int")
    df = computed(df, low=F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
    starts = F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0)))
    marked = F.transform(starts, lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
                         .bitwiseAND(F.bitwise_not("low")).bitwiseOR(i.cast("long")))
    df = computed(df, marked=F.sort_array(marked))

    def same(x: Column, y: Column) -> Column:  # equal above the low bits
        return F.coalesce(x.bitwiseXOR(y) <= F.col("low"), F.lit(False)) & (x.bitwiseXOR(y) >= 0)

    again = F.filter("marked", lambda x, k: same(x, F.get("marked", k - 1)) | same(x, F.get("marked", k + 1)))
    return computed(df, places=F.transform(again, lambda x: x.bitwiseAND(F.col("low"))))


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, verdict and cleaned text of every row.

    ``base_failed`` is the verdict on length and repetition, ``kept`` the
    whole one; ``clean_text`` holds the lines that passed.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    rows = computed(rows, words=words_of(F.col("text")), lines=lines)
    rows = computed(rows, good=F.filter(F.array_distinct("lines"), lambda line: ~line_fails(line)))
    length = F.length(F.array_join("lines", ""))
    rows = computed(
        rows, n_words=F.size("words").cast("long"), word_chars=F.length(F.array_join("words", "")).cast("long"),
        n_symbols=F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        lost=F.when(length > 0, 1 - F.length(F.array_join("good", "")) / length).otherwise(0.0),
        clean_text=F.array_join("good", "\n")).drop("text", "lines", "good")
    rows = _repeated_places(rows)
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.array(p, p + 1, p + 2))))
    rows = computed(rows, n_repeat_words=F.size(covered).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & (F.col("lost") <= MAX_LOST)).alias("kept"),
                       "lost", "clean_text")
