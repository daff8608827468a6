"""Mixing of sources to target weights by entropy balancing.

Every text has a rate, the number of times that the mix takes it. Among all
rates up to a bound that give each source its target of words, entropy balancing
picks those closest to 1 in relative entropy. They are exponentials of a
text's size times one dual variable per source, cut at the bound. The dual is convex and is
solved by Newton's method for all sources at once; each iteration sums over
how many texts of a source have each size.

Rates become whole copies by comparing their fractions with a random number
that the text itself determines. A shift per source, found by trying many at
once in each pass, brings the words taken to the target, but for about one
text. So a text's copies follow from its own row and a few numbers of its source,
and no text moves.

Defined cases: a null text has no words. A null source is a source of its own.
Rows with a repeated id are separate texts, but those equal in id and text are
taken equally often. An empty table gives no rows. The number of sources, not
of texts, bounds what the driver holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.session import cut_lineage, stored_result

WORD = r"[^\x20\x09-\x0D]+"
SHIFTS, PASSES = 64, 4   # shifts that one pass tries, and passes
WEIGHTS = (5.0, 2.0, 1.0)


def capped_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` by weight; no target exceeds ``most`` times its source's size."""
    targets, free, left = {}, [s for s in sizes if sizes[s] > 0], total
    while free:
        unit = left / sum(weights[s] for s in free)
        full = [s for s in free if unit * weights[s] > most * sizes[s]]
        if not full:
            targets |= {s: unit * weights[s] for s in free}
            break
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free = [s for s in free if s not in full]
    return {s: targets.get(s, 0.0) for s in sizes}


def _by_source(rows: DataFrame, names: str, values: dict) -> DataFrame:
    """Attach each source's values to its rows."""
    table = rows.sparkSession.createDataFrame([(s, *v) for s, v in values.items()], f"of string, {names}")
    return rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _rate(most: int) -> Column:
    """Exponential of the size times the source's dual variable, cut at the bound."""
    return F.exp(F.least(F.col("dual") * F.col("size"), F.log(F.lit(float(most)))))


def balance(sizes: DataFrame, targets: dict, most: int, tolerance: float = 1e-6) -> dict:
    """Dual variable of each source at which its tilted words meet its target.

    ``sizes`` has ``source``, ``size`` and ``texts``, the number of texts of that
    size. The dual's gradient is the tilted words less the target; its
    curvature weighs the words below the bound by their size. A step that leaves the
    range known to hold the solution halves that range instead.
    """
    ranges = {s: (-50.0, 50.0) for s, t in targets.items() if t > 0}  # nothing is taken, all is at the bound
    dual, found = {s: 0.0 for s in ranges}, {}
    while dual:
        words = F.col("texts") * F.col("size") * _rate(most)
        free = F.when(_rate(most) < most, words * F.col("size")).otherwise(0.0)
        sums = (_by_source(sizes, "dual double", {s: (v,) for s, v in dual.items()})
                .groupBy("source").agg(F.sum(words).alias("words"), F.sum(free).alias("slope")).collect())
        for r in sums:
            s, (low, high) = r["source"], ranges[r["source"]]
            miss = targets[s] - r["words"]
            ranges[s] = low, high = (dual[s], high) if miss > 0 else (low, dual[s])
            step = dual[s] + miss / r["slope"] if r["slope"] else high
            if abs(miss) <= tolerance * targets[s] or high - low < 1e-15:
                found[s] = float(f"{dual.pop(s):.8g}")  # sums in another order give the same
            else:
                dual[s] = step if low < step < high else (low + high) / 2
    return found


def _copies(shift: Column, most: int) -> Column:
    whole = F.floor(_rate(most) + F.col("draw") + shift)
    return F.greatest(F.lit(0), F.least(F.lit(most), whole)).cast("long")


def _shifts(rows: DataFrame, duals: dict, targets: dict, most: int) -> dict:
    """Shift of each source at which the words of its whole copies come nearest to its target."""
    ranges, best = {s: (-2.0, 2.0) for s in duals}, {s: 0.0 for s in duals}
    points = [F.col("low") + F.col("step") * k for k in range(SHIFTS + 1)]
    words = F.array(*(F.sum(_copies(p, most) * F.col("size")) for p in points)).alias("words")
    for _ in range(PASSES):
        known = {s: (duals[s], low, (high - low) / SHIFTS) for s, (low, high) in ranges.items()}
        tried = _by_source(rows, "dual double, low double, step double", known)
        for s, found in tried.groupBy("source").agg(words).collect():
            _, low, step = known[s]
            past = next((k for k, w in enumerate(found) if w > targets[s]), SHIFTS)
            ranges[s] = low + step * max(past - 1, 0), low + step * max(past, 1)
            best[s] = low + step * min(range(SHIFTS + 1), key=lambda k: abs(found[k] - targets[s]))
    return best


def _weighed(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> list[Column]:
    """What decides a text's copies: its source, its words, and a number between 0 and 1."""
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("long"), size), F.lit(1 << 50)) / float(1 << 50)
    return [F.col(source_col).cast("string").alias("source"), size.alias("size"), draw.alias("draw")]


def _plan(rows: DataFrame, weights: tuple, share: float, most: int) -> dict:
    """Per source: its words, its target, its dual variable, shifts for long and short texts, what is short."""
    stats = {r["source"]: r for r in rows.groupBy("source").agg(F.sum("size").alias("size"), F.avg("size").alias("mean")).collect()}
    names = sorted(stats, key=lambda s: (s is None, s or ""))
    sizes = {s: stats[s]["size"] for s in names}
    targets = capped_targets(sizes, {s: weights[k % len(weights)] for k, s in enumerate(names)},
                             share * sum(sizes.values()), most)
    duals = balance(cut_lineage(rows.groupBy("source", "size").agg(F.count("*").alias("texts"))), targets, most)
    shifts = _shifts(rows, duals, targets, most)
    # Short texts make up for what the last long one leaves over or open.
    short = {s: stats[s]["mean"] / 2 for s in duals}
    parted = cut_lineage(_by_source(rows, "dual double, shift double, short double",
                                    {s: (duals[s], shifts[s], short[s]) for s in duals})
                         .withColumn("words", _copies(F.col("shift"), most) * F.col("size")))
    held = dict(map(tuple, parted.where("size > short").groupBy("source").agg(F.sum("words")).collect()))
    rest = {s: targets[s] - held.get(s, 0) for s in duals}
    fine = shifts | _shifts(parted.where("size <= short").select("source", "size", "draw"), duals, rest, most)
    return {s: (sizes[s], float(targets[s]), duals.get(s), shifts.get(s), fine.get(s), short.get(s)) for s in names}


def _with_copies(rows: DataFrame, plan: dict, most: int) -> DataFrame:
    shift = F.when(F.col("size") <= F.col("short"), F.col("fine")).otherwise(F.col("shift"))
    known = "source_size long, target double, dual double, shift double, fine double, short double"
    return _by_source(rows, known, plan).withColumn("copies", F.coalesce(_copies(shift, most), F.lit(0)))


@stored_result
def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies``.

    The sources, in the order of their names with null last, take ``weights``
    in turn. Together they get ``share`` times the words of all texts, none
    more than ``most`` times its own.
    """
    rows = cut_lineage(docs.select(F.col(id_col).cast("long").alias("doc_id"), *_weighed(docs, id_col, text_col, source_col)))
    return (_with_copies(rows, _plan(rows, weights, share, most), most)
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def repeat_texts(docs: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: int = 2,
                 id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, all their columns kept.

    First come the texts taken at least once, then those taken twice, so that copies
    of a text do not follow each other. No text is shuffled.
    """
    weighed = _weighed(docs, id_col, text_col, source_col)
    plan = _plan(cut_lineage(docs.select(*weighed)), weights, share, most)
    taken = _with_copies(docs.select(F.struct("*").alias("row"), *weighed), plan, most)
    return reduce(DataFrame.unionAll, (taken.where(F.col("copies") >= k).select("row.*") for k in range(1, most + 1)))
