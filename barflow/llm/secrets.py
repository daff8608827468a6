"""Secrets in texts: known patterns, and strings of high entropy.

Three patterns name their secrets: assignments to a password-like name,
access keys, and long hexadecimal strings. Other long strings of mixed letters
and digits are judged by the Shannon entropy of their characters in a window
that slides over the string. Each step takes one character out and one in, so
only the counts of these two change. The bar depends on the characters that
the string uses. Placeholders and identifiers on an allow list are left alone.

Paths of words are left alone, too. Slashes and dashes also occur in encoded
keys, and addresses may end with a key, so a string with several of them is
judged piece by piece and as a whole: what is not made of words must pass the
same window.

All of it is DataFrame expressions. Places are counted in code points.

Defined cases: a null text is an empty one, without secrets. Rows with a
repeated id are scanned each. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.columns import computed

#: Kind, pattern, pattern of what must be long enough in a match, least length.
PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
]
ENTROPY = "entropy"
KINDS = [*(kind for kind, *_ in PATTERNS), ENTROPY]

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits a character that a random string of the class passes and words do not, narrowest class first.
BARS = [(r"^[0-9a-fA-F]+$", 2.9), (r"^[A-Za-z0-9]+$", 3.6), (r"^[A-Za-z0-9+/_=-]+$", 3.6)]
#: Placeholders, UUIDs and dates, which look random but open nothing.
ALLOWED = (r"(?i)example|placeholder|changeme|x{6}|0{8}|(^|[^0-9a-f])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
           r"|[0-9]{4}-[0-9]{2}-[0-9]{2}")
#: What may be a path or a ruled line, and what parts its pieces.
PATH, BORDER = "/.*/.*/|--", "/+|--+"
#: Words and numbers: whole between other characters, or runs of four and more.
WORDS = (r"(?<![A-Za-z0-9])(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?![A-Za-z0-9])"
         r"|[A-Z]?[a-z]{4,}|[A-Z]{4,}|[0-9]{4,}|[+/_=-]")
WORDLESS = 0.45        # share of characters outside words, from which a piece of a path is no name

_SPANS = "array<struct<start: int, kind: int, end: int>>"


def _places(text: str, pattern: str, found: Column, kind: int) -> Column:
    """Start and end of each match in ``found``, from the lengths of what lies between them."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(so_far: Column, pair: Column) -> Column:
        begin = so_far["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    return F.slice(F.aggregate(pairs, start, step)["spans"], 1, F.size(found))


def window_entropy(text: Column) -> Column:
    """Highest Shannon entropy, in bits, of ``WINDOW`` neighbouring characters of a string."""
    def weight(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(0.0)

    def count(window: Column, letter: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, letter))

    first = F.substring(text, 1, WINDOW)
    total = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0),
                        lambda total, letter: total + weight(count(first, letter)))
    start = F.struct(total.alias("sum"), total.alias("least"))

    def step(so_far: Column, at: Column) -> Column:
        window = F.substr(text, at, F.lit(WINDOW))
        out, new = F.substr(text, at, F.lit(1)), F.substr(text, at + WINDOW, F.lit(1))
        gone = count(window, out)
        come = count(window, new) - F.when(out == new, 1).otherwise(0)
        total = so_far["sum"] - weight(gone) + weight(gone - 1) - weight(come) + weight(come + 1)
        return F.struct(total.alias("sum"), F.least(so_far["least"], total).alias("least"))

    steps = F.when(F.length(text) > WINDOW, F.sequence(F.lit(1), F.length(text) - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    return F.log2(F.lit(WINDOW)) - F.aggregate(steps, start, step)["least"] / WINDOW


def _random(text: Column) -> Column:
    path = text.rlike(PATH)

    def judged(part: Column) -> Column:
        bar = F.coalesce(*(F.when(part.rlike(letters), bits) for letters, bits in BARS))
        mixed = (F.length(part) >= WINDOW) & part.rlike("[0-9]") & part.rlike("[A-Za-z]") & ~part.rlike(ALLOWED)
        named = path & (F.length(F.regexp_replace(part, WORDS, "")) < WORDLESS * F.length(part))
        return F.when(mixed & ~named, window_entropy(part) >= bar).otherwise(False)

    whole = F.array(text)  # last, as pieces are shorter and mostly settle it
    return F.exists(F.when(path, F.concat(F.split(text, BORDER), whole)).otherwise(whole), judged)


def _with_spans(rows: DataFrame) -> DataFrame:
    """Add ``spans`` to rows with a ``text`` that is not null."""
    columns = rows.columns
    found = {kind: F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for kind, pattern, *_ in PATTERNS}
    rows = computed(rows, **found, candidate=F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))
    none = F.array().cast(_SPANS)
    spans = []
    for k, (kind, pattern, group, least) in enumerate(PATTERNS):
        long = F.transform(kind, lambda m: F.length(F.regexp_extract(m, pattern, group)) >= least)
        places = F.filter(F.arrays_zip(_places("text", pattern, F.col(kind), k).alias("span"), long.alias("long")),
                          lambda x: x["long"])
        spans.append(F.when(F.size(kind) > 0, F.transform(places, lambda x: x["span"])).otherwise(none))
    unusual = F.transform("candidate", _random)
    rows = computed(rows, known=F.concat(*spans), unusual=unusual)
    places = F.filter(F.arrays_zip(_places("text", CANDIDATE, F.col("candidate"), len(PATTERNS)).alias("span"),
                                   F.col("unusual").alias("high")), lambda x: x["high"])
    rows = computed(rows, more=F.when(F.exists("unusual", lambda x: x), F.transform(places, lambda x: x["span"]))
                    .otherwise(none))
    new = F.filter("more", lambda x: ~F.exists("known", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    return rows.select(*columns, F.sort_array(F.concat("known", new)).alias("spans"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end), sorted, of every row.

    ``kind`` is a position in ``KINDS``. Strings of high entropy are reported
    where no pattern has matched.
    """
    return _with_spans(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))).drop("text")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _masked(text: Column, spans: Column, mask: str) -> Column:
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(so_far: Column, span: Column) -> Column:
        gap = F.substr(text, so_far["at"] + 1, F.greatest(span["start"] - so_far["at"], F.lit(0)))
        inside = span["start"] < so_far["at"]
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"),
                        F.concat(so_far["text"], gap, F.when(inside, "").otherwise(mask)).alias("text"))

    return F.aggregate(spans, start, step, lambda x: F.concat(x["text"], F.substr(text, x["at"] + 1)))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """All rows and columns, with ``mask`` in place of every secret; overlapping ones share a mask."""
    held = [F.col(f"`{c}`").alias(f"column_{k}") for k, c in enumerate(docs.columns) if c != text_col]
    text = F.col(text_col).cast("string")
    found = _with_spans(docs.select(*held, text.isNull().alias("missing"), F.coalesce(text, F.lit("")).alias("text")))
    clean = F.when(F.size("spans") > 0, _masked(F.col("text"), F.col("spans"), mask)).otherwise(F.col("text"))
    return found.select(*(F.when(~F.col("missing"), clean).alias(c) if c == text_col else
                          F.col(f"column_{k}").alias(c) for k, c in enumerate(docs.columns)))
