"""Mixing sources to target weights by repeating documents.

Words are summed per source, every source gets a target share of all words, and its
repetition rate is target over size.  A document is emitted ``floor(rate)`` times, plus
once more if a number drawn from its id falls below the rate's fraction.

A source of few or very unequal documents could miss its target by far in a single draw.  So
``DRAWS`` seeds are tried at once, and each source keeps the one that comes nearest.  Every
rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import ordered_cumsum, positions
from .tables import stored
from .words import WORD

#: Source weights in order of the sources' names, repeating.
WEIGHTS = (5, 2, 1)
#: No source, and so no document, is taken more often than this.
MOST_REPEATS = 3
#: Seeds tried per source.
DRAWS = 32
#: A table of sources up to this many rows goes to every executor (about 100 bytes each).
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target, rate`` from rows of ``(source, size)``.

    Sources in order of code points (NULL last) take ``weights`` in turn and share all words
    by weight.  A target ends at ``most_repeats`` times its source's size; the excess is shared
    anew by weight until no target is above.  In order of the weight share at which a source
    fills up, the full ones come first, so running totals find them all at once.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = stored(totals.withColumn("unnamed", F.col("source").isNull()), "source-sizes")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = positions(totals, [], ["unnamed", "source"]).withColumn(
        "weight", F.get(turn, ((F.col("position") - 1) % len(weights)).cast("int"))
    )
    weighed = stored(
        weighed.withColumn("most", F.col("source_size") * float(most_repeats))
        .withColumn("full_at", F.col("most") / F.col("weight")), "source-weights",
    )
    running = ordered_cumsum(weighed, [], ["full_at", "position"], ["most", "weight"])
    everything = weighed.agg(F.sum("source_size").alias("all_words"), F.sum("weight").alias("all_weight"))
    left = F.col("all_words") - (F.col("cum_most") - F.col("most"))
    open_weight = F.col("all_weight") - (F.col("cum_weight") - F.col("weight"))
    judged = running.crossJoin(F.broadcast(everything)).withColumn("full", left >= F.col("full_at") * open_weight)
    judged = stored(judged, "source-levels")
    level = judged.agg(
        F.try_divide(
            F.max("all_words") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))), F.lit(0.0)),
            F.sum(F.when(~F.col("full"), F.col("weight"))),
        ).alias("words_per_weight")
    )
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", F.col("weight") * F.col("words_per_weight")))
    return judged.crossJoin(F.broadcast(level)).select("source", "source_size", target.alias("target")).withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )


def drawn(seed: Column, fraction: Column) -> Column:
    """Whether a document is drawn once more: true for ``fraction`` of all ids."""
    return F.shiftrightunsigned(F.xxhash64(seed, "doc_id"), 11) * F.lit(2.0**-53) < fraction


def with_nearest_seed(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``targets`` with the ``seed`` whose draw brings each source nearest to its target."""
    fraction = F.col("rate") - F.floor("rate")
    seeds = range(seed, seed + DRAWS)
    words = sizes.join(small(targets), F.col("source").eqNullSafe(F.col("target_source"))).groupBy(*targets.columns).agg(
        *[F.sum(F.when(drawn(F.lit(s), fraction), F.col("size")).otherwise(0)).alias(f"words_{s}") for s in seeds]
    )
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = F.array(*[F.struct(F.abs(F.col(f"words_{s}") - wanted).alias("miss"), F.lit(s).alias("seed")) for s in seeds])
    return words.select(*targets.columns, F.array_min(misses)["seed"].alias("seed"))


def small(sources: DataFrame) -> DataFrame:
    """A stored table of sources, marked for broadcast where its size allows."""
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def repetitions(docs: DataFrame, weights: tuple = WEIGHTS, most_repeats: float = MOST_REPEATS, seed: int = 42) -> DataFrame:
    """``document`` (every column of the input), ``size``, ``source_size``, ``target`` and
    ``copies``, one row per input row, also where the mix takes none.

    A NULL text has size 0.  Rows that repeat an id share its draw.
    """
    whole = docs.select(F.struct("*").alias("document"), "source", "doc_id",
                        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    sizes = stored(whole.select("source", "doc_id", "size"), "document-sizes")
    targets = stored(source_targets(sizes, weights, most_repeats).withColumnRenamed("source", "target_source"), "source-targets")
    targets = stored(with_nearest_seed(sizes, targets, seed), "source-seeds")
    copies = F.floor("rate") + drawn(F.col("seed"), F.col("rate") - F.floor("rate")).cast("long")
    return whole.join(small(targets), F.col("source").eqNullSafe(F.col("target_source"))).select(
        "document", "size", "source_size", "target", F.least(copies, F.lit(int(most_repeats))).alias("copies")
    )


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, most_repeats: float = MOST_REPEATS, seed: int = 42) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the input's columns."""
    taken = repetitions(docs, weights, most_repeats, seed).filter("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")
