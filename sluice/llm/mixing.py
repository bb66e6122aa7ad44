"""Mix documents of several sources so that each source gives a target number of words.

Entropy balancing: of all ways to repeat documents that meet the targets, the
one that stays closest to taking each document once, measured by relative
entropy. Its dual has one number per source. With it, a document of ``size``
words is taken at the rate ``exp(tilt * size)``, at most ``cap`` times. Newton
steps over the whole corpus find the tilts, and rates are then rounded to whole
copies whose words add up to the target.

Everything is built-in functions. Texts are read once, to count their words;
after that only ids, sources and sizes move.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import corpus_table, stored

WORD = r"[^\x20\x09-\x0D]++"
#: Weights of the sources in order, over and over.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a multiple of those of the corpus, and the most copies of a document.
SHARE, CAP = 1.5, 2
#: Allowed relative distance between a source's expected words and its target, and Newton steps at most.
TOLERANCE, STEPS = 1e-6, 60
#: To meet the target in whole copies: documents of one source and size class that may be rounded the other way, and
#: ways to begin with one of them.
SPARE, TRIALS = 16, 64

#: Null is a source of its own, after all others.
_SOURCE = ["no_source", "source"]


def _same(left: str, right: str, names: list[str]) -> Column:
    condition = F.lit(True)
    for name in names:
        condition = condition & F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return condition


def document_sizes(docs: DataFrame, *, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Documents as ``doc_id, no_source, source, size``, equal ones as one row with their number ``rows``."""
    source = F.col(f"`{source_col}`").cast("string")
    return (docs.select(F.col(f"`{id_col}`").alias("doc_id"), source.isNull().alias("no_source"), source.alias("source"),
                        F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
            .groupBy("doc_id", *_SOURCE, "size").agg(F.count("*").alias("rows")))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, cap: float = CAP) -> DataFrame:
    """One row per source with its words (``source_size``) and the words it is to give (``target``).

    Sources share ``share`` times all words by weight, in code point order. None gives more
    than ``cap`` times its own words; what is left over goes to the others by weight.
    """
    sources = sizes.groupBy(*_SOURCE).agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(*_SOURCE))
    weighed = sources.select("*", F.element_at(F.array(*map(F.lit, map(float, weights))), (place - 1) % len(weights) + 1).alias("weight"),
                             (F.col("source_size") * float(cap)).alias("limit"))
    # Sources reach their limit in the order of limit / weight. The level is the words per unit of
    # weight if all before a source have reached theirs; the true level is the highest of these.
    before = Window.orderBy(F.col("limit") / F.col("weight"), *_SOURCE).rowsBetween(Window.unboundedPreceding, -1)
    total = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0.0))
    level = ((F.sum("source_size").over(everything) * float(share) - total("limit", before))
             / (total("weight", everything) - total("weight", before)))
    levels = weighed.withColumn("level", level)
    return levels.select(*_SOURCE, "source_size", F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target"))


def _rate(size: Column, tilt: Column, cap: float) -> Column:
    return F.least(F.exp(tilt * size), F.lit(float(cap)))


def balanced_tilts(sizes: DataFrame, targets: DataFrame, cap: float = CAP) -> DataFrame:
    """``targets`` with the ``tilt`` at which each source's expected words are its target.

    All sources take a Newton step together, on the logarithm of the expected words, in one
    pass over the numbers of documents by source and size. A step that would leave the range
    known to hold the solution halves that range instead.
    """
    counts = stored(sizes.where("size > 0").groupBy(*_SOURCE, "size").agg(F.sum("rows").alias("rows")), "document-sizes")
    # The smallest size bounds the tilt from both sides.
    start = (counts.groupBy(*_SOURCE).agg(F.min("size").alias("least")).alias("c")
             .join(targets.alias("t"), _same("c", "t", _SOURCE), "right"))
    ratio = F.try_divide("target", "source_size")
    top = math.log(cap) / F.col("least")
    state = stored(start.select("t.*", F.when(ratio < 1, F.log(ratio) / F.col("least")).otherwise(0.0).alias("low"),
                                F.when(ratio < 1, 0.0).otherwise(top).alias("high"),
                                F.when(ratio >= cap * (1 - TOLERANCE), top).otherwise(0.0).alias("tilt")), "tilts")
    rate = _rate(F.col("size"), F.col("tilt"), cap)
    words = F.col("rows") * F.col("size") * rate
    for _ in range(STEPS):
        sums = (counts.alias("c").join(state.alias("s"), _same("c", "s", _SOURCE)).select("c.*", "s.tilt")
                .groupBy(*_SOURCE).agg(F.sum(words).alias("words"), F.sum(F.when(rate < cap, words * F.col("size")).otherwise(0.0)).alias("slope")))
        off = F.log(F.col("words") / F.col("target"))
        low, high = F.when(off <= 0, F.col("tilt")).otherwise(F.col("low")), F.when(off >= 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - off * F.try_divide(F.col("words"), F.col("slope"))
        done = F.abs(off) <= TOLERANCE
        new = F.when(done | off.isNull(), F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2)
        moved = state.alias("s").join(sums.alias("w"), _same("s", "w", _SOURCE), "left")
        state = stored(moved.select("s.no_source", "s.source", "source_size", "target", low.alias("low"), high.alias("high"),
                                    new.alias("tilt"), F.coalesce(done, F.lit(True)).alias("done")), "tilts")
        if state.where("NOT done").isEmpty():
            break
    else:
        raise ArithmeticError(f"sources did not reach their targets in {STEPS} steps")
    # Sums of parallel tasks differ in their last digits; rounding keeps these out of the result.
    return state.select(*_SOURCE, "source_size", "target", F.round("tilt", 12).alias("tilt"))


def _turns(planned: DataFrame) -> DataFrame:
    """Documents to round the other way, so that each source's words come to its target.

    For every source and power of two, up to SPARE documents of that size are at hand in each
    direction, those whose rounding was closest. From the largest on, each is turned if that brings
    the source nearer to its target, like the digits of a number. Up to TRIALS times this starts with
    another document turned already, which also finds pairs; the nearest result counts.
    """
    words = F.col("size") * F.col("rows")
    up = F.col("copies") < F.col("rate")
    unit = F.struct("doc_id", "size", F.when(up, words).otherwise(-words).alias("change"))
    near = F.abs(F.col("rate") + F.col("draw") - F.when(up, F.col("copies") + 1).otherwise(F.col("copies")))
    spare = (planned.where((F.col("copies") != F.col("rate")) & (F.col("size") > 0))
             .groupBy(*_SOURCE, F.floor(F.log2(words)).alias("power"), up.alias("up"),
                      F.pmod(F.xxhash64("doc_id", F.lit("spare")), F.lit(SPARE)).alias("part"))
             .agg(F.min_by(unit, F.struct(near, "doc_id", "size")).alias("unit")))
    by_size = F.struct((-F.abs("unit.change")).alias("by"), F.col("unit"))
    spare = spare.groupBy(*_SOURCE).agg(F.transform(F.array_sort(F.collect_list(by_size)), lambda u: u["unit"]).alias("units"))
    missing = planned.groupBy(*_SOURCE).agg((F.first("target") - F.sum(words * F.col("copies"))).alias("missing"))
    both = spare.alias("a").join(missing.alias("b"), _same("a", "b", _SOURCE)).select("a.*", "missing")

    def state(left: Column, turned: Column) -> Column:
        return F.struct(F.abs(left).alias("off"), F.size(turned).alias("n"), left.alias("left"), turned.alias("turned"))

    def turn(now: Column, item: Column) -> Column:
        left = now["left"] - item["change"]
        better = (F.abs(left) < now["off"]) & ~F.array_contains(now["turned"], item)
        return F.when(better, state(left, F.concat(now["turned"], F.array(item)))).otherwise(now)

    starts = F.concat(F.array(F.slice("units", 1, 0)), F.transform(F.slice("units", 1, TRIALS), lambda u: F.array(u)))
    change = lambda some: F.aggregate(some, F.lit(0).cast("long"), lambda total, u: total + u["change"])
    results = F.transform(starts, lambda some: F.aggregate("units", state(F.col("missing") - change(some), some), turn))
    return both.select(*_SOURCE, F.explode(F.array_min(results)["turned"]).alias("u")).select(
        *_SOURCE, "u.doc_id", "u.size", F.signum(F.col("u.change")).cast("long").alias("turn"))


def mixing_plan(docs: DataFrame, *, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, cap: int = CAP,
                text_col: str = "text", id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """How often to take each document: ``doc_id, source, size, source_size, target, rate, copies``.

    One row per input row. ``copies`` is one of the two whole numbers next to ``rate``, chosen by a
    hash of the id, so a rerun gives the same mix. Documents without words are taken once and count
    for nothing. Rows equal in id, source and size are taken equally often; a null id is an id, and
    a null source is a source. A source of few documents can miss its target by part of the smallest.
    """
    sizes = stored(document_sizes(docs, text_col=text_col, id_col=id_col, source_col=source_col), "documents-by-size")
    tilts = balanced_tilts(sizes, stored(source_targets(sizes, weights, share, cap), "source-targets"), cap)
    draw = F.pmod(F.xxhash64(F.col("d.doc_id"), F.col("d.size")), F.lit(1 << 40)) / float(1 << 40)
    rated = sizes.alias("d").join(tilts.alias("t"), _same("d", "t", _SOURCE)).select(
        "d.*", "source_size", "target", _rate(F.col("size"), F.col("tilt"), cap).alias("rate"), draw.alias("draw"))
    planned = stored(rated.withColumn("copies", F.floor(F.col("rate") + F.col("draw"))), "rounded-copies")
    unit = [*_SOURCE, "doc_id", "size"]
    whole = planned.alias("p").join(_turns(planned).alias("u"), _same("p", "u", unit), "left").select(
        "p.*", F.coalesce("turn", F.lit(0)).alias("turn"))
    return (whole.withColumn("copies", F.col("copies") + F.col("turn"))
            .select("doc_id", "source", "size", "source_size", "target", "rate", "copies",
                    F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("row")).drop("row"))


def mixed_documents(docs: DataFrame, plan: DataFrame, *, text_col: str = "text", id_col: str = "doc_id",
                    source_col: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``plan`` says, with their own columns only."""
    wanted = plan.where("copies > 0").select("doc_id", "source", "size", "copies").distinct().alias("p")
    sized = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(f"`{id_col}`").alias("doc_id"),
                        F.col(f"`{source_col}`").cast("string").alias("source"),
                        F.coalesce(F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    taken = sized.alias("d").join(wanted, _same("d", "p", ["doc_id", "source", "size"]))
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    plan = mixing_plan(corpus_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate")
