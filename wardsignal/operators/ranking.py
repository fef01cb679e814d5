"""Exact positions, running totals and quantiles without a single-task window.

A window with no (or a very coarse) partition key pulls every row into one task.
These helpers cut the sort order into pieces instead: a bounded sample of sort keys
gives the cut points once, they travel as literals, and each row's piece is a plain
expression on its own key.  So every part of a plan, and every rerun, puts a row into
the same piece.  Running totals inside a piece plus the totals of the pieces before it
are exact, whatever the cut points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import cols, quoted
from ..session import default_partitions
from ..sources.stage import stored

#: Sampled sort keys per piece; they only even out the pieces, never change a result.
KEYS_PER_PIECE = 40


def piece_of(df: DataFrame, key_cols: list, pieces: int) -> Column:
    """The number of the piece that holds a row, from 0 in ascending order of ``key_cols``.

    NULL keys sort first.  One job collects at most ``pieces * KEYS_PER_PIECE`` keys.
    The search looks at the first cut of each block of cuts, then inside one block.
    """
    keys = df.select(*[F.col(quoted(c)).alias(f"k{i}") for i, c in enumerate(key_cols)])
    types = [f.dataType for f in keys.schema]
    drawn = keys.orderBy(F.rand(17)).limit(pieces * KEYS_PER_PIECE).orderBy(*keys.columns).collect()
    picked = [drawn[len(drawn) * i // pieces] for i in range(1, pieces)] if drawn else []
    cuts = list(dict.fromkeys(picked))
    if not cuts:
        return F.lit(0)
    key = F.struct(*[F.col(quoted(c)).alias(f"k{i}") for i, c in enumerate(key_cols)])
    as_column = lambda row: F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(zip(row, types))])
    width = math.isqrt(len(cuts) - 1) + 1
    blocks = [[as_column(c) for c in cuts[i : i + width]] for i in range(0, len(cuts), width)]
    not_above = lambda found: F.size(F.filter(found, lambda c: c <= key))
    block = not_above(F.array(*[b[0] for b in blocks]))
    inside = not_above(F.get(F.array(*[F.array(*b) for b in blocks]), block - 1))
    return F.when(block == 0, F.lit(0)).otherwise((block - 1) * width + inside).cast("int")


def ordered_cumsum(
    df: DataFrame,
    group_cols: list,
    order_cols: list,
    value_cols: list,
    partitions: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive running sums of ``value_cols`` within each group, in ascending order of the
    columns ``order_cols`` (NULL first; NULL is a group of its own).

    ``order_cols`` should give a total order inside a group for the result to be
    deterministic.  Pieces number ``spark.sql.shuffle.partitions`` unless ``partitions``
    says otherwise, so they follow the size the session is set up for.
    """
    pieces = partitions or default_partitions(df.sparkSession)
    piece = piece_of(df, [*group_cols, *order_cols], pieces)
    cell = F.struct(piece.alias("piece"), *[F.col(quoted(g)).alias(f"g{i}") for i, g in enumerate(group_cols)])
    tagged = df.withColumn("_cell", cell)
    within = (
        Window.partitionBy("_cell").orderBy(*cols(order_cols)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged.select("*", *[F.sum(v).over(within).alias(f"_loc_{v}") for v in value_cols])
    totals = tagged.groupBy("_cell").agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = (
        Window.partitionBy(*[F.col(f"_cell.g{i}") for i in range(len(group_cols))])
        .orderBy("_cell.piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        "_cell", *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols]
    )
    return local.join(offsets, "_cell").select(
        *cols(df.columns),
        *[(F.col(f"_loc_{v}") + F.col(f"_off_{v}")).alias(f"{prefix}{v}") for v in value_cols],
    )


def positions(df: DataFrame, group_cols: list, order_cols: list, name: str = "position",
              partitions: int | None = None) -> DataFrame:
    """1-based position of each row inside its group in ascending ``order_cols`` order."""
    tagged = df.withColumn("_one", F.lit(1).cast("long"))
    out = ordered_cumsum(tagged, group_cols, order_cols, ["_one"], partitions, prefix="_pos")
    return out.withColumnRenamed("_pos_one", name).drop("_one")


def exact_quantiles(df: DataFrame, group_cols: list, value_col: str, probs: list) -> DataFrame:
    """Exact quantiles per group, interpolating linearly between order statistics.

    For ``n`` non-NULL values the ``p`` quantile sits at 0-based rank ``(n - 1) p``
    (the median of an even count is the mean of the two middle values).  Values
    are first counted per (group, value) (combined map-side; measurements repeat a
    lot), the distinct values get running counts with ``ordered_cumsum``, and each
    needed order statistic is found as the value whose run of positions covers it.
    The needed positions (two per group and probability, so bounded by the caller's
    groups) are broadcast; no group is ever gathered into one task.
    Returns ``group_cols + [prob, quantile]``; groups without values are absent.
    """
    vals = df.filter(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).cast("double").alias("_v"))
    # Stored: the cut points, the running counts and the totals each read the counts.
    counts = stored(vals.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c")), "value-counts")
    runs = ordered_cumsum(counts, group_cols, ["_v"], ["_c"]).select(
        *group_cols, "_v", (F.col("cum__c") - F.col("_c") + 1).alias("_first"), F.col("cum__c").alias("_last")
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    at = (F.col("_n") - 1) * F.col("prob")
    wanted = totals.select(*group_cols, "_n", F.explode(p_arr).alias("prob")).select(
        *group_cols, "prob",
        (F.floor(at) + 1).cast("long").alias("_lo"),
        (F.ceil(at) + 1).cast("long").alias("_hi"),
        (at - F.floor(at)).alias("_frac"),
    )
    needed = wanted.select(
        *[F.col(g).alias(f"_g_{g}") for g in group_cols], "prob", "_frac",
        F.explode(F.array(
            F.struct(F.col("_lo").alias("_pos"), F.lit("lo").alias("_side")),
            F.struct(F.col("_hi").alias("_pos"), F.lit("hi").alias("_side")),
        )).alias("e"),
    ).select(*[f"_g_{g}" for g in group_cols], "prob", "_frac", "e._pos", "e._side")
    cond = (F.col("_first") <= F.col("_pos")) & (F.col("_pos") <= F.col("_last"))
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    hit = runs.join(F.broadcast(needed), cond)
    agg = hit.groupBy(*group_cols, "prob").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_vhi"),
        F.max("_frac").alias("_frac"),
    )
    return agg.select(
        *group_cols, "prob", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("quantile")
    )


def top_rows(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (each task keeps at most ``n`` candidates)."""
    return df.orderBy(*order).limit(n)
