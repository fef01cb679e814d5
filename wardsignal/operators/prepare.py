"""Training-set preparation: exact stratified split, folds, missing indicators,
train-only median fill, class weights, standardisation and reproducible sampling.

Row choice is a function of the seed and the row key only (a keyed hash), never
of partitioning, so reruns on any cluster give the same split.  Fitted values
(medians, means, scales, weights: one number per column) are the only things that
reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import col, cols
from .ranking import exact_quantiles, positions, top_rows


def keyed_hash(key: str, seed: int, salt: str = "") -> Column:
    """A deterministic pseudo-random order of rows: ``md5('<seed>:<salt><key>')``."""
    return F.md5(F.concat(F.lit(f"{seed}:{salt}"), F.col(key).cast("string")))


def largest_remainder(counts: dict, total: int) -> dict:
    """Share ``total`` slots among classes proportionally to ``counts``: floors first,
    leftovers to the largest fractional remainders (ties: smaller class value)."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    exact = {c: total * k / n for c, k in counts.items()}
    out = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(out.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - out[c]), c))[:left]:
        out[c] += 1
    return out


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` = 'test' / 'train' with exactly ``ceil(test_share * n)`` test rows,
    shared among classes by largest remainder; inside a class the rows with the
    lowest keyed hash go to test.

    Class sizes are one small aggregate; ranks inside a class come from
    ``positions`` (range-partitioned, never a single-task window).
    """
    counts = {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    t = math.ceil(round(test_share * n, 9))
    quota = largest_remainder(counts, t)
    ranked = positions(df.withColumn("_h", keyed_hash(key, seed)), [label], ["_h", key], name="_rank")
    q = F.create_map(*[x for c, v in quota.items() for x in (F.lit(c), F.lit(v))]) if quota else None
    is_test = F.col("_rank") <= q[F.col(label)] if q is not None else F.lit(False)
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_h", "_rank")


def stratified_folds(train: DataFrame, label: str, key: str, k: int, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in ``0..k-1``; inside each class fold sizes differ by at most one."""
    ranked = positions(train.withColumn("_h", keyed_hash(key, seed, f"fold{k}:")), [label], ["_h", key], name="_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank")


def sample_rows(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows chosen by keyed hash (a bounded top-n)."""
    return top_rows(df.withColumn("_h", keyed_hash(key, seed, "sample:")), [F.col("_h"), F.col(key)], n).drop("_h")


def value_columns(columns: list) -> list:
    """Predictors that get a missing indicator and a median (all but ``_count`` columns)."""
    return [c for c in columns if not c.endswith("_count")]


def missing_indicator_columns(columns: list) -> list:
    return [f"{c}_missing" for c in value_columns(columns)]


def missing_indicators_long(df: DataFrame, key: str, columns: list) -> DataFrame:
    """``(key, indicator, missing)`` for every non-count predictor, before filling."""
    cols = value_columns(columns)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f"{c}_missing").alias("indicator"), col(c).isNull().cast("int").alias("missing"))
        for c in cols
    ]))
    return df.select(key, stacked.alias("m")).select(key, "m.indicator", "m.missing")


def unpivot_values(df: DataFrame, columns: list) -> DataFrame:
    """``(column, value)`` rows for the given numeric columns (NULLs kept)."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), col(c).cast("double").alias("value")) for c in columns
    ]))
    return df.select(stacked.alias("u")).select("u.column", "u.value")


def fit_fill_values(train: DataFrame, columns: list) -> DataFrame:
    """``(column, fill_value)``: exact train median per value column, 0 for ``_count``
    columns and for columns with no train value."""
    spark = train.sparkSession
    vals = value_columns(columns)
    names = spark.createDataFrame([(c,) for c in columns], "column string")
    if not vals:
        return names.select("column", F.lit(0.0).alias("fill_value"))
    med = exact_quantiles(unpivot_values(train, vals), ["column"], "value", [0.5]).select("column", "quantile")
    out = names.join(med, "column", "left").select(
        "column",
        F.when(F.col("column").endswith("_count"), F.lit(0.0))
        .otherwise(F.coalesce(F.col("quantile"), F.lit(0.0)))
        .alias("fill_value"),
    )
    return out


def collect_values(table: DataFrame, key: str = "column", value: str = "fill_value") -> dict:
    """A fitted one-number-per-column table as a dict (model-sized)."""
    return {r[key]: r[value] for r in table.collect()}


def apply_fill(df: DataFrame, columns: list, fills: dict, indicators: bool = True) -> DataFrame:
    """Missing indicators (optional) taken before filling, then NULLs replaced by
    the fitted values, everything as double; other columns pass through."""
    keep = [c for c in df.columns if c not in columns]
    filled = [F.coalesce(col(c).cast("double"), F.lit(float(fills.get(c, 0.0)))).alias(c) for c in columns]
    ind = [col(c).isNull().cast("double").alias(f"{c}_missing") for c in value_columns(columns)] if indicators else []
    return df.select(*cols(keep), *filled, *ind)


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """``(scheme, target, weight)``: boosting (positives × neg / max(pos, 1)) and balanced (n / 2 n_c)."""
    agg = train.agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    n = F.col("pos") + F.col("neg")
    def row(scheme, target, weight):
        return F.struct(F.lit(scheme).alias("scheme"), F.lit(target).alias("target"), weight.cast("double").alias("weight"))

    rows = F.array(
        row("boosting", 0, F.lit(1.0)),
        row("boosting", 1, F.col("neg") / F.greatest(F.col("pos"), F.lit(1))),
        row("balanced", 0, F.try_divide(n.cast("double"), F.when(F.col("neg") > 0, 2 * F.col("neg")))),
        row("balanced", 1, F.try_divide(n.cast("double"), F.when(F.col("pos") > 0, 2 * F.col("pos")))),
    )
    return agg.select(F.explode(rows).alias("w")).select("w.scheme", "w.target", "w.weight")


def weight_column(label: str, weights: dict) -> Column:
    """Per-row weight from a ``{target: weight}`` dict."""
    return F.when(F.col(label) == 1, F.lit(float(weights[1]))).otherwise(F.lit(float(weights[0])))


def fit_standardizer(train: DataFrame, columns: list) -> DataFrame:
    """``(column, mean, scale)``: mean and population deviation (1 when 0) per column.

    The columns are stacked as ``(index, value)`` rows and reduced by one two-value
    aggregate per index (combined map-side), instead of one wide aggregate with two
    expressions per column.
    """
    stacked = train.select(F.posexplode(F.array(*[col(c).cast("double") for c in columns])).alias("i", "v"))
    stats = stacked.groupBy("i").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd"))
    names = F.array(*[F.lit(c) for c in columns])
    return stats.select(
        F.element_at(names, F.col("i") + 1).alias("column"),
        "mean",
        F.when(F.coalesce(F.col("sd"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
    )


def apply_standardizer(df: DataFrame, params: dict) -> DataFrame:
    """``(x - mean) / scale`` for the columns in ``params`` = {column: (mean, scale)}."""
    keep = [c for c in df.columns if c not in params]
    z = [((col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in params.items()]
    return df.select(*cols(keep), *z)
