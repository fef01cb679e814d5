"""Evaluation of scored rows: threshold metrics, ROC curve and area, average
precision and reliability curves.

Every function takes ``(scored, label, score, by)`` so one pass serves several
models, stages or horizons.  Curve metrics work on per-distinct-score counts
(one aggregate, combined map-side) and their running totals (``ordered_cumsum``),
never on a single-task global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.stage import stored
from .ranking import exact_quantiles, ordered_cumsum


def _safe(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def threshold_metrics(scored: DataFrame, label: str, score: str, threshold: float = 0.5, by: list = ()) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and specificity at ``threshold``.

    A zero denominator gives 0.
    """
    by = list(by)
    pred = F.col(score) >= threshold
    y = F.col(label) == 1
    agg = scored.groupBy(*by).agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(~pred & ~y).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return agg.select(
        *by, "tp", "fp", "fn", "tn",
        _safe(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _safe(tp, tp + fp).alias("precision"),
        _safe(tp, tp + fn).alias("recall"),
        _safe(2 * tp, 2 * tp + fp + fn).alias("f1"),
        _safe(tn, tn + fp).alias("specificity"),
    )


def score_counts(scored: DataFrame, label: str, score: str, by: list = ()) -> DataFrame:
    """Positives and negatives per distinct score, with running totals (``cum_pos``,
    ``cum_neg``) from the top score down."""
    by = list(by)
    counts = scored.filter(F.col(score).isNotNull()).groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )
    # Stored: running totals read the counts three times.
    falling = stored(counts.withColumn("_falling", -F.col(score)), "score-counts")
    return ordered_cumsum(falling, by, ["_falling"], ["pos", "neg"]).drop("_falling")


def class_totals(counts: DataFrame, by: list) -> DataFrame:
    """``P`` and ``N`` per group: one row per group of ``by``."""
    return counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def roc_curve(scored: DataFrame, label: str, score: str, by: list = ()) -> DataFrame:
    """(threshold, fpr, tpr) from (NULL, 0, 0) through every distinct score, descending.

    Collinear points are kept.  An empty class gives rate 0.
    """
    by = list(by)
    c = score_counts(scored, label, score, by)
    # One row per group (the caller's models / stages / horizons), so broadcasting it
    # keeps the per-score rows where they are.
    totals = F.broadcast(class_totals(c, by).withColumn("_k", F.lit(1)))
    c = c.withColumn("_k", F.lit(1)).join(totals, by + ["_k"]).drop("_k")
    points = c.select(
        *by,
        F.col(score).cast("double").alias("threshold"),
        _safe(F.col("cum_neg"), F.col("N")).alias("fpr"),
        _safe(F.col("cum_pos"), F.col("P")).alias("tpr"),
    )
    origin = scored.select(*by).distinct() if by else scored.sparkSession.range(1).select()
    origin = origin.select(*by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points).orderBy(*by, F.col("threshold").desc_nulls_first())


def roc_auc(scored: DataFrame, label: str, score: str, by: list = ()) -> DataFrame:
    """``n_pos, n_neg, roc_auc``: pairs ranked correctly plus half the tied pairs over P·N
    (NULL when a class is empty)."""
    by = list(by)
    c = score_counts(scored, label, score, by)
    above = F.col("cum_pos") - F.col("pos")
    return c.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_num"),
    ).select(
        *by, "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_num") / (F.col("n_pos") * F.col("n_neg"))).alias("roc_auc"),
    )


def average_precision(scored: DataFrame, label: str, score: str, by: list = ()) -> DataFrame:
    """``pr_auc`` = Σ Δrecall · precision over distinct scores (ties enter together),
    with prevalence and lift = pr_auc / prevalence."""
    by = list(by)
    c = score_counts(scored, label, score, by)
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = c.groupBy(*by).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos") * prec).alias("_num"),
    )
    pr = F.try_divide(F.col("_num"), F.col("P").cast("double"))
    prevalence = F.try_divide(F.col("P").cast("double"), F.col("P") + F.col("N"))
    return agg.select(*by, pr.alias("pr_auc"), prevalence.alias("prevalence"), F.try_divide(pr, prevalence).alias("lift"))


def quantile_edges(scored: DataFrame, score: str, by: list = (), bins: int = 10) -> dict:
    """Exact inner quantile edges per group: ``{group tuple: [edge, ...]}`` (bins − 1 per group)."""
    by = list(by)
    probs = [i / bins for i in range(1, bins)]
    q = exact_quantiles(scored, by, score, probs).collect()
    out: dict = {}
    for r in sorted(q, key=lambda r: r["prob"]):
        out.setdefault(tuple(r[b] for b in by), []).append(r["quantile"])
    return out


def reliability_curve(scored: DataFrame, label: str, score: str, by: list = (), bins: int = 10) -> DataFrame:
    """Per non-empty quantile bin: rows, mean score and observed positive rate.

    The bin of a score is the number of inner edges strictly below it.  The edges
    (bins − 1 numbers per group) are fitted exactly and inlined as a literal map,
    so binning is a projection, not a join.
    """
    by = list(by)
    edges = quantile_edges(scored, score, by, bins)
    if not edges:
        return scored.select(*by, F.lit(0).alias("bin"), F.lit(0).cast("long").alias("n_rows"),
                             F.lit(0.0).alias("mean_score"), F.lit(0.0).alias("observed_rate")).limit(0)
    if by:
        key = F.struct(*[F.col(b) for b in by])
        lit_map = F.create_map(*[
            x for g, e in edges.items()
            for x in (F.struct(*[F.lit(v).alias(b) for v, b in zip(g, by)]), F.array(*[F.lit(float(v)) for v in e]))
        ])
        arr = lit_map[key]
    else:
        arr = F.array(*[F.lit(float(v)) for v in edges[()]])
    s = F.col(score)
    b = F.size(F.filter(arr, lambda e: e < s)).cast("int")
    return scored.filter(s.isNotNull()).withColumn("bin", b).groupBy(*by, "bin").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    )
