"""Class-weighted L2 logistic regression by Newton steps.

A step needs the loss, the gradient and the matrix of second derivatives at the current
coefficients.  Each is a sum over rows: tasks sum their own, Spark adds these up, and one small
system of equations per model is solved on the driver.  Models that differ in penalty or left-out
fold take their steps in the same jobs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_STEPS = 100
#: The largest change of a coefficient in the last step.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Penalty:
    """One model to fit: the coefficients β that minimise ``c · Σ w · logloss + ½‖β‖²`` over the
    rows outside ``fold``.  The intercept is not penalised; ``weights`` are those of the classes 0 and 1."""

    c: float
    weights: tuple = (1.0, 1.0)
    fold: int | None = None


class LogisticModel:
    family = "logistic"

    def __init__(self, coefficients: np.ndarray, intercept: float):
        self.coefficients, self.intercept = np.asarray(coefficients, dtype=float), float(intercept)

    def log_odds(self, inputs: Column) -> Column:
        terms = F.zip_with(inputs, F.array(*map(F.lit, self.coefficients.tolist())), lambda x, b: x * b)
        return F.aggregate(terms, F.lit(self.intercept), lambda total, term: total + term)

    def probability(self, inputs: Column) -> Column:
        """The probability of class 1 from an array column of model inputs."""
        return 1 / (1 + F.exp(-self.log_odds(inputs)))

    def save(self, spark: SparkSession, path: str) -> None:
        row = (self.coefficients.tolist(), self.intercept)
        spark.createDataFrame([row], "coefficients array<double>, intercept double").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, family: str = "logistic") -> LogisticModel:
        row = spark.read.parquet(path).first()
        return cls(row["coefficients"], row["intercept"])


def fold_scales(data: DataFrame, folds: list, inputs: str = "x") -> dict:
    """Mean and deviation (1 where 0) of every input over the rows outside each fold."""
    others = F.filter(F.array(*map(F.lit, folds)), lambda f: f != F.col("fold"))
    values = data.select(F.explode(others).alias("without"), inputs).select("without", F.posexplode(inputs).alias("i", "v"))
    stats = values.groupBy("without", "i").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("deviation"))
    # Two numbers per fold and model input.
    rows = stats.orderBy("without", "i").collect()
    return {
        f: (np.array([r["mean"] for r in rows if r["without"] == f]), np.array([r["deviation"] or 1.0 for r in rows if r["without"] == f]))
        for f in folds
    }


def _scaled(x: np.ndarray, fold: int | None, scales: dict) -> np.ndarray:
    if fold in scales:
        mean, deviation = scales[fold]
        x = (x - mean) / deviation
    return np.hstack([x, np.ones((len(x), 1))])


def _table(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = batch["x"].flatten().to_numpy(zero_copy_only=False)
    return x.reshape(batch.num_rows, -1), batch["label"].to_numpy(), batch["fold"].to_numpy(zero_copy_only=False)


def _rows(data: DataFrame, inputs: str, label: str) -> DataFrame:
    fold = F.col("fold").cast("int") if "fold" in data.columns else F.lit(None).cast("int")
    return data.select(F.col(inputs).alias("x"), F.col(label).cast("double").alias("label"), fold.alias("fold"))


def fit(data: DataFrame, penalties: list[Penalty], scales: dict | None = None, inputs: str = "x", label: str = "label") -> list[LogisticModel]:
    """One model per penalty.  ``data`` is read once a step, so callers store or persist it.

    ``scales`` names folds whose models take inputs standardised without that fold's rows.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows, scales = _rows(data, inputs, label), scales or {}
    n = data.select(F.size(inputs)).first()
    size = (n[0] if n else 0) + 1
    at = np.zeros((len(penalties), size))
    before, worth = at.copy(), np.full(len(penalties), np.inf)
    ridge = np.append(np.ones(size - 1), 0.0)
    moving = set(range(len(penalties)))

    for _ in range(MOST_STEPS):
        if not moving:
            break
        now = {i: at[i].copy() for i in moving}

        def summed(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            totals = {i: np.zeros(1 + size + size * size) for i in now}
            for batch in batches:
                x, y, folds = _table(batch)
                for fold in {penalties[i].fold for i in now}:
                    use = folds != fold if fold is not None else np.ones(len(y), dtype=bool)
                    z, t = _scaled(x[use], fold, scales), y[use]
                    for i in (i for i in now if penalties[i].fold == fold):
                        w = np.where(t == 1, penalties[i].weights[1], penalties[i].weights[0])
                        odds = z @ now[i]
                        p = 1 / (1 + np.exp(-odds))
                        loss = w @ np.logaddexp(0, np.where(t == 1, -odds, odds))
                        curve = (z * (w * p * (1 - p))[:, None]).T @ z
                        totals[i] += np.concatenate([[loss], z.T @ (w * (p - t)), curve.ravel()])
            for i, total in totals.items():
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([total], pa.list_(pa.float64()))], ["fit", "sums"])

        parts = rows.mapInArrow(summed, "fit int, sums array<double>").select("fit", array_to_vector("sums").alias("sums"))
        added = parts.groupBy("fit").agg(vector_to_array(Summarizer.sum(F.col("sums"))).alias("sums"))
        for row in added.collect():
            i, total = row["fit"], np.array(row["sums"])
            c = penalties[i].c
            value = c * total[0] + (ridge * at[i] ** 2).sum() / 2
            if value > worth[i] + 1e-9 * abs(worth[i]):  # stepped too far
                at[i] = (at[i] + before[i]) / 2
                continue
            gradient = c * total[1 : size + 1] + ridge * at[i]
            step = np.linalg.lstsq(c * total[size + 1 :].reshape(size, size) + np.diag(ridge), gradient)[0]
            before[i], worth[i] = at[i].copy(), value
            at[i] = at[i] - step
            if np.abs(step).max() <= TOLERANCE:
                moving.discard(i)
    return [LogisticModel(b[:-1], b[-1]) for b in at]


def held_out_scores(data: DataFrame, penalties: list[Penalty], inputs: str = "x", label: str = "label") -> DataFrame:
    """``(fit, label, probability)`` of each penalty's left-out rows, by a model of the others.
    ``fit`` is the penalty's place; inputs are standardised without the left-out rows."""
    scales = fold_scales(data, sorted({p.fold for p in penalties}), inputs)
    models = fit(data, penalties, scales, inputs, label)
    names = ["fit", "label", "probability"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, folds = _table(batch)
            for i, (penalty, model) in enumerate(zip(penalties, models)):
                held = folds == penalty.fold
                odds = _scaled(x[held], penalty.fold, scales) @ np.append(model.coefficients, model.intercept)
                values = [pa.array(np.full(len(odds), i, np.int32)), pa.array(y[held]), pa.array(1 / (1 + np.exp(-odds)))]
                yield pa.RecordBatch.from_arrays(values, names)

    return _rows(data, inputs, label).mapInArrow(score, "fit int, label double, probability double")
