"""Fitting, scoring, tuning and storing classifiers.

Model inputs are the predictor columns after missing indicators and the fitted
fill values (and, for the linear model, the fitted standardisation), as an array
column; only those fitted numbers and the model itself reach the driver.
"""

from __future__ import annotations

import itertools
import json
import random
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import col
from ..sources.stage import rows_so_far, stored
from . import logistic, prepare, trees
from .metrics import roc_auc

MODEL_CLASSES = {"logistic": logistic.LogisticModel, "forest": trees.TreeEnsemble, "boosted": trees.TreeEnsemble}


@dataclass
class Preprocessing:
    """Fitted input preparation: predictor order, fill values and optional scaling."""

    predictors: list
    fills: dict
    scaling: dict = field(default_factory=dict)

    @property
    def columns(self) -> list:
        return self.predictors + prepare.missing_indicator_columns(self.predictors)

    def to_rows(self) -> list:
        return [
            (i, c, float(self.fills.get(c, 0.0)) if c in self.predictors else None,
             *(self.scaling.get(c, (None, None))))
            for i, c in enumerate(self.columns)
        ]

    @classmethod
    def from_rows(cls, rows: list) -> "Preprocessing":
        rows = sorted(rows, key=lambda r: r[0])
        preds = [r[1] for r in rows if r[2] is not None]
        fills = {r[1]: r[2] for r in rows if r[2] is not None}
        scaling = {r[1]: (r[3], r[4]) for r in rows if r[3] is not None}
        return cls(preds, fills, scaling)


def fit_preprocessing(rows: DataFrame, predictors: list, scale: bool = False) -> Preprocessing:
    """Fill values (and optionally scaling) fitted on ``rows``."""
    fills = prepare.collect_values(prepare.fit_fill_values(rows, predictors))
    prep = Preprocessing(list(predictors), fills)
    return with_scaling(prep, rows) if scale else prep


def with_scaling(prep: Preprocessing, rows: DataFrame) -> Preprocessing:
    """``prep`` plus mean / population-deviation scaling fitted on ``rows`` after filling."""
    filled = prepare.apply_fill(rows, prep.predictors, prep.fills)
    st = prepare.fit_standardizer(filled, prep.columns).collect()
    scaling = {r["column"]: (float(r["mean"] or 0.0), float(r["scale"])) for r in st}
    return Preprocessing(list(prep.predictors), dict(prep.fills), scaling)


def input_values(prep: Preprocessing) -> Column:
    """The model inputs of a row as an array: filled predictors, then their missing indicators,
    scaled where the preparation says so."""
    filled = {c: F.coalesce(col(c).cast("double"), F.lit(float(prep.fills.get(c, 0.0)))) for c in prep.predictors}
    missing = {f"{c}_missing": col(c).isNull().cast("double") for c in prepare.value_columns(prep.predictors)}
    values = filled | missing
    for c, (mean, scale) in prep.scaling.items():
        values[c] = (values[c] - F.lit(mean)) / F.lit(scale)
    return F.array(*[values[c] for c in prep.columns])


def model_input(df: DataFrame, prep: Preprocessing, keep: list, label: str | None = None) -> DataFrame:
    """``keep`` columns, the optional ``label`` as double, and the model inputs as the array ``x``."""
    extra = [F.col(label).cast("double").alias("label")] if label else []
    return df.select(*keep, *extra, input_values(prep).alias("x"))


def add_probability(df: DataFrame, model, prep: Preprocessing, out: str) -> DataFrame:
    """``df`` with the model's positive-class probability as a further column ``out``."""
    return df.withColumn(out, model.probability(input_values(prep)))


def weights_of(train: DataFrame, label: str, family: str) -> tuple:
    """The weights of the classes 0 and 1: positives against negatives for boosting, else balanced."""
    scheme = "boosting" if family == "boosted" else "balanced"
    rows = prepare.class_weights(train, label).filter(F.col("scheme") == scheme).collect()
    found = {int(r["target"]): float(r["weight"] if r["weight"] is not None else 1.0) for r in rows}
    return found[0], found[1]


#: The finished searches of a run and where each stored its held-out scores.
SEARCHES = "settings string, scores string"


def recipe(family: str, setting: dict, weights: tuple = (1.0, 1.0), seed: int = 42, fold: int | None = None):
    """What one fit needs to know, from a member of the family's grid."""
    if family == "logistic":
        return logistic.Penalty(float(setting["C"]), weights, fold)
    depth = setting["max_depth"]
    return trees.Recipe(
        family, int(setting["n_trees"]), None if depth is None else int(depth), int(setting.get("min_leaf", 1)),
        float(setting.get("rate", 1.0)), float(setting.get("subsample", 1.0)), seed, fold, weights,
    )


def fit(data: DataFrame, family: str, setting: dict, weights: tuple = (1.0, 1.0), seed: int = 42):
    """One model of the rows of ``data`` (``stay_id``, ``label`` and the inputs ``x``)."""
    if family == "logistic":
        # Stored: every Newton step reads the rows.
        return logistic.fit(stored(data, "fit-rows"), [recipe(family, setting, weights)])[0]
    return trees.fit_ensemble(data, recipe(family, setting, weights, seed))


def score(model, data: DataFrame, keep: list, threshold: float = 0.5) -> DataFrame:
    """``keep`` columns plus ``probability`` of the positive class and ``predicted``."""
    out = data.withColumn("probability", model.probability(F.col("x")))
    out = out.withColumn("predicted", (F.col("probability") >= threshold).cast("int"))
    return out.select(*keep, *([c for c in ("label",) if c in data.columns]), "probability", "predicted")


def coefficient_table(spark: SparkSession, model: logistic.LogisticModel, columns: list) -> DataFrame:
    rows = [(c, float(b)) for c, b in zip(columns, model.coefficients)] + [("(intercept)", model.intercept)]
    return spark.createDataFrame(rows, "column string, coefficient double")


def sample_settings(grid: dict, n: int, seed: int = 42) -> list:
    """Up to ``n`` distinct settings drawn from the grid without replacement."""
    keys = list(grid)
    combos = [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]
    rng = random.Random(seed)
    return rng.sample(combos, min(n, len(combos)))


def setting_text(setting: dict) -> str:
    return json.dumps(setting, sort_keys=True)


def cross_validated_auc(data: DataFrame, family: str, settings: list, k: int, weights: tuple, folder: str, seed: int = 42) -> list:
    """Mean held-out ROC-AUC over ``k`` folds (column ``fold``) for each setting.

    All settings and folds of a family are fitted in the same jobs.  Their held-out scores are
    stored below ``folder`` with a row that names them, so a search that finds them there does not
    fit again.  Folds that hold one class only are left out of the mean.
    """
    spark = data.sparkSession
    texts = [setting_text(s) for s in settings]
    asked = json.dumps([family, k, seed, texts])
    done = {r["settings"]: r["scores"] for r in rows_so_far(spark, f"{folder}/searches", SEARCHES)}
    if asked not in done:
        recipes = [recipe(family, s, weights, seed, fold) for s in settings for fold in range(k)]
        held_out = logistic.held_out_scores if family == "logistic" else trees.held_out_scores
        name = uuid.uuid4().hex
        done[asked] = f"{folder}/scores/{name}"
        held_out(data, recipes).write.parquet(done[asked])
        spark.createDataFrame([(asked, done[asked])], SEARCHES).coalesce(1).write.parquet(f"{folder}/searches/{name}")
    scored = spark.read.schema("fit int, label double, probability double").parquet(done[asked])
    areas = roc_auc(scored, "label", "probability", ["fit"]).groupBy((F.col("fit") / k).cast("int").alias("setting"))
    # One row per tried setting.
    found = {r["setting"]: r["area"] for r in areas.agg(F.avg("roc_auc").alias("area")).collect()}
    return [(text, found.get(i)) for i, text in enumerate(texts)]


def save_bundle(folder: str, family: str, model, prep: Preprocessing, levels: dict, spark: SparkSession) -> None:
    """Persist the model, the fitted preparation (feature order, fills, scaling) and the
    one-hot levels under ``folder``."""
    model.save(spark, f"{folder}/model")
    spark.createDataFrame(
        prep.to_rows(), "position int, column string, fill double, mean double, scale double"
    ).coalesce(1).write.parquet(f"{folder}/preprocessing")
    spark.createDataFrame(
        [(family, json.dumps(levels, sort_keys=True))], "family string, levels string"
    ).coalesce(1).write.parquet(f"{folder}/meta")


def load_bundle(spark: SparkSession, folder: str) -> tuple:
    """``(family, model, preprocessing, levels)`` from a saved bundle."""
    meta = spark.read.parquet(f"{folder}/meta").first()
    family = meta["family"]
    model = MODEL_CLASSES[family].load(spark, f"{folder}/model", family)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/preprocessing").collect()]
    return family, model, Preprocessing.from_rows(rows), json.loads(meta["levels"])
