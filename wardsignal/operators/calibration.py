"""Probability calibration: isotonic (MLlib), sigmoid (one-feature logistic fit) and
the k-fold calibrated ensemble."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import cols


def fit_isotonic(df: DataFrame, score: str, label: str, weight: str | None = None) -> IsotonicRegressionModel:
    """Non-decreasing step map of ``score`` minimising squared error to ``label``.

    Equal scores are pooled to their mean label; predictions interpolate between
    fitted points and clamp outside them.
    """
    est = IsotonicRegression(featuresCol=score, labelCol=label, predictionCol="_iso", isotonic=True)
    if weight:
        est = est.setWeightCol(weight)
    data = df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label),
                     *([F.col(weight)] if weight else []))
    return est.fit(data.filter(F.col(score).isNotNull()))


def apply_isotonic(model: IsotonicRegressionModel, df: DataFrame, score: str, out: str = "calibrated") -> DataFrame:
    """Add the calibrated score column (the model's prediction for ``score``)."""
    model = model.copy()
    model.setFeaturesCol(score).setPredictionCol(out)
    return model.transform(df)


def fit_sigmoid(df: DataFrame, score: str, label: str) -> tuple:
    """``(a, b)`` minimising the log loss of ``1 / (1 + exp(-(a s + b)))`` (unweighted,
    unpenalised)."""
    assembled = VectorAssembler(inputCols=[score], outputCol="_s_vec").transform(
        df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))
    )
    lr = LogisticRegression(featuresCol="_s_vec", labelCol=label, regParam=0.0, standardization=False,
                            maxIter=200, tol=1e-12)
    m = lr.fit(assembled)
    return float(m.coefficients[0]), float(m.intercept)


def sigmoid_expression(a: float, b: float, score: str) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) * F.col(score) + F.lit(b))))


class FoldEnsemble:
    """Models that each left out one fold, with the isotonic map of their left-out scores.

    ``members`` are pairs of a model with ``add_probability(df, out)`` and its map.  The
    calibrated score is the members' mean, added to the rows in one pass.
    """

    def __init__(self, members: list):
        self.members = members

    def add_score(self, df: DataFrame, out: str = "calibrated") -> DataFrame:
        columns = df.columns
        for i, (model, isotonic) in enumerate(self.members):
            df = apply_isotonic(isotonic, model.add_probability(df, f"_raw{i}"), f"_raw{i}", f"_cal{i}")
        mean = sum(F.col(f"_cal{i}") for i in range(len(self.members))) / F.lit(float(len(self.members)))
        return df.select(*cols(columns), mean.alias(out))


def fold_ensemble(train: DataFrame, fold_col: str, k: int, fit: Callable, label: str) -> FoldEnsemble:
    """Per fold: ``fit`` a model on the other folds and an isotonic map on this fold's scores.

    Folds are fitted side by side, each as its own Spark jobs.
    """
    sizes = {r[fold_col]: r["n"] for r in train.groupBy(fold_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    # A fold can be empty when the train part is tiny; it then contributes no member.
    folds = [f for f in range(k) if sizes.get(f) and sizes[f] < sum(sizes.values())]
    if not folds:
        raise ValueError("calibration needs at least two non-empty folds")

    def member(fold: int) -> tuple:
        model = fit(train.filter(F.col(fold_col) != fold))
        held = model.add_probability(train.filter(F.col(fold_col) == fold), "_score")
        return model, fit_isotonic(held, "_score", label)

    with ThreadPoolExecutor(max_workers=len(folds)) as pool:
        return FoldEnsemble(list(pool.map(member, folds)))


def probability_of_positive(df: DataFrame, col: str = "probability") -> Column:
    """The positive-class entry of an MLlib probability vector."""
    return vector_to_array(F.col(col))[1]
