"""Model jobs: fit, score, tune, calibrate and sweep horizons.

Fitted models are kept with the study's data, so jobs that share a model (for
example scoring and explaining) fit it once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import BOOSTED_BEST, BOOSTED_GRID, FOREST_GRID, FOREST_SETTINGS, ICU_PRESET, LOGISTIC_C_GRID, Study
from ..operators import audits, calibration, metrics, models, prepare
from ..sources import stage
from . import evaluation
from .context import study_data
from .prepare import COMPOSITE, TrainingData, training_data

class Fitted:
    """A fitted model with the preparation it was fitted with."""

    def __init__(self, family: str, model, prep: models.Preprocessing):
        self.family, self.model, self.prep = family, model, prep

    def scorer(self, keep: list, label: str | None = "target"):
        def apply(df: DataFrame) -> DataFrame:
            data = models.model_input(df, self.prep, keep, label)
            return models.score(self.model, data, keep)
        return apply

    def add_probability(self, df: DataFrame, out: str = "probability") -> DataFrame:
        return models.add_probability(df, self.model, self.prep, out)


def fit_family(train: DataFrame, predictors: list, family: str, setting: dict, seed: int = 42,
               prep: models.Preprocessing | None = None) -> Fitted:
    """Fit one model family on ``train`` (preparation fitted on the same rows unless given)."""
    if prep is None:
        prep = models.fit_preprocessing(train, predictors, scale=(family == "logistic"))
    elif family == "logistic" and not prep.scaling:
        # Fill values come from the caller; the linear model's scaling is refitted on these rows.
        prep = models.with_scaling(prep, train)
    data = models.model_input(train, prep, ["stay_id"], "target")
    return Fitted(family, models.fit(data, family, setting, models.weights_of(train, "target", family), seed), prep)


def _logistic_all_rows(spark, root, study) -> Fitted:
    t = training_data(spark, root, study)
    return t.data.shared(("fit", "logistic", "all rows"),
                         lambda: fit_family(t.table, t.predictors, "logistic", {"C": 1.0}, study.seed))


def fit_logistic_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression (C = 1) on standardised inputs."""
    f = _logistic_all_rows(spark, root, study)
    return models.coefficient_table(spark, f.model, f.prep.columns)


def score_rows_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Positive-class probability and prediction at 0.5 for every training-table row."""
    t = training_data(spark, root, study)
    f = _logistic_all_rows(spark, root, study)
    return f.scorer(["stay_id"])(t.table).select("stay_id", "probability", "predicted")


def fitted_on_train(t: TrainingData, family: str, setting: dict) -> Fitted:
    """The model of one family and setting, fitted on the train part."""
    key = ("fit", family, models.setting_text(setting), t.horizon, t.target)
    return t.data.shared(key, lambda: fit_family(t.train, t.predictors, family, setting, t.study.seed,
                                                 t.preprocessing(scale=(family == "logistic"))))


def fit_forest_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Class-balanced forest (400 trees, depth 8, 5 rows per leaf) scored on the test rows."""
    t = training_data(spark, root, study)
    f = fitted_on_train(t, "forest", FOREST_SETTINGS)
    return f.scorer(["stay_id"])(t.test).select("stay_id", "probability", "predicted")


def fit_boosted_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Positive-weighted boosted trees with the preset best settings (400 trees, depth 4, rate 0.05, subsample 0.85), scored on the test rows."""
    t = training_data(spark, root, study)
    f = fitted_on_train(t, "boosted", BOOSTED_BEST)
    return f.scorer(["stay_id"])(t.test).select("stay_id", "probability", "predicted")


def _search_spaces(study: Study) -> dict:
    return {
        "logistic": [{"C": c} for c in LOGISTIC_C_GRID],
        "forest": models.sample_settings(FOREST_GRID, 15, study.seed),
        "boosted": models.sample_settings(BOOSTED_GRID, 15, study.seed),
    }


def random_search(spark: SparkSession, root: str, study: Study = ICU_PRESET, families=("logistic", "forest", "boosted"),
                  spaces: dict | None = None, progress: str | None = None) -> DataFrame:
    """Mean 5-fold ROC-AUC of every tried setting per family; ``is_best`` marks the top one.

    ``spaces`` lists the settings to try per family, by default up to 15 of each grid.  Finished
    families are noted in the folder ``progress``; a search that finds some there skips them.
    """
    t = training_data(spark, root, study)
    spaces = spaces or _search_spaces(study)
    progress = progress or stage.run_folder(spark, "search")
    folds = prepare.stratified_folds(t.train, "target", "stay_id", study.tuning_folds, study.seed)
    # Unscaled inputs: the linear model's scaling is refitted without each fold.
    data = stage.stored(models.model_input(folds, t.preprocessing(), ["stay_id", "fold"], "target"), "fit-rows")
    rows = []
    for family in families:
        weights = models.weights_of(t.train, "target", family)
        results = models.cross_validated_auc(data, family, spaces[family], study.tuning_folds, weights, f"{progress}/{family}", study.seed)
        best = max(range(len(results)), key=lambda i: (results[i][1] is not None, results[i][1] or 0.0, -i))
        rows += [(family, text, auc, int(i == best)) for i, (text, auc) in enumerate(results)]
    return spark.createDataFrame(rows, "family string, setting string, mean_cv_auc double, is_best int")


def shared_search(spark: SparkSession, root: str, study: Study = ICU_PRESET, spaces: dict | None = None,
                  progress: str | None = None) -> DataFrame:
    """The random search of these settings, run once for all jobs of a study."""
    key = ("search", models.setting_text(spaces) if spaces else "preset")
    return study_data(spark, root, study).shared(key, lambda: random_search(spark, root, study, spaces=spaces, progress=progress))


def random_search_tuning_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Up to 15 settings per family scored by 5-fold ROC-AUC."""
    return shared_search(spark, root, study)


def calibrated_on(train: DataFrame, predictors: list, fills: dict, family: str, setting: dict,
                  study: Study = ICU_PRESET) -> calibration.FoldEnsemble:
    """The calibrated ensemble of one family over the folds of ``train``."""
    folds = stage.stored(prepare.stratified_folds(train, "target", "stay_id", study.calibration_folds, study.seed), "folds")
    prep = models.Preprocessing(list(predictors), dict(fills))
    fit = lambda rows: fit_family(rows, predictors, family, setting, study.seed, prep)
    return calibration.fold_ensemble(folds, "fold", study.calibration_folds, fit, "target")


def calibrated_ensemble(t: TrainingData, family: str, setting: dict) -> calibration.FoldEnsemble:
    """The calibrated ensemble of one family fitted on the train part."""
    return t.data.shared(("calibrated", family, models.setting_text(setting), t.horizon, t.target),
                         lambda: calibrated_on(t.train, t.predictors, t.fills, family, setting, t.study))


def calibrate_fold_ensemble_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Test rows scored by the raw logistic model and its 3-fold isotonic-calibrated ensemble."""
    t = training_data(spark, root, study)
    setting = {"C": 1.0}
    raw = fitted_on_train(t, "logistic", setting).add_probability(t.test)
    return calibrated_ensemble(t, "logistic", setting).add_score(raw).select("stay_id", "target", "probability", "calibrated")


def refuse_overlap(t: TrainingData) -> None:
    """Fail if a subject has stays in both the train and the test part."""
    overlap = audits.split_overlap(t.split).first()
    if overlap["n_overlap_subjects"]:
        raise RuntimeError(f"{t.horizon} h: subjects in both train and test: {overlap['sample']}")


def horizon_sensitivity(spark: SparkSession, root: str, study: Study = ICU_PRESET, setting: dict = BOOSTED_BEST,
                        out_csv: str | None = None, target: str = COMPOSITE) -> DataFrame:
    """Per horizon: cohort size, positive rate, split sizes, class weight and test metrics
    of one boosted model with fixed settings, trained to predict the label ``target``."""
    def one(h: int) -> tuple[tuple, DataFrame]:
        t = training_data(spark, root, study, h, target)
        refuse_overlap(t)
        counts = t.split.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.sum("target").alias("pos")).collect()
        c = {r["split"]: (int(r["n"]), int(r["pos"] or 0)) for r in counts}
        n = sum(v[0] for v in c.values())
        pos = sum(v[1] for v in c.values())
        train_n, train_pos = c.get("train", (0, 0))
        weight = (train_n - train_pos) / max(train_pos, 1)
        f = fitted_on_train(t, "boosted", setting)
        scored = f.scorer(["stay_id"])(t.test).withColumn("horizon_hours", F.lit(int(h)))
        sizes = (study.observation_hours, int(h), n, pos / n if n else None, train_n, c.get("test", (0, 0))[0], weight)
        # Stored: every metric reads the scores, and scoring walks all trees.
        return sizes, stage.stored(scored.select("stay_id", "horizon_hours", "label", "probability", "predicted"), "scores")

    # A fit keeps few tasks busy, so the horizons are fitted side by side.
    with ThreadPoolExecutor(max_workers=len(study.horizons)) as pool:
        rows, scored_parts = zip(*pool.map(one, sorted(study.horizons)))
    sizes = spark.createDataFrame(list(rows), "observation_hours int, horizon_hours int, cohort_n bigint, positive_rate double, "
                                        "train_n bigint, test_n bigint, scale_pos_weight double")
    scored = scored_parts[0]
    for p in scored_parts[1:]:
        scored = scored.unionByName(p)
    m = evaluation.evaluate(scored, "label", "probability", ["horizon_hours"])
    out = sizes.join(m.select("horizon_hours", *evaluation.SIX_METRICS), "horizon_hours", "left").orderBy("horizon_hours")
    out = out.select("observation_hours", "horizon_hours", "cohort_n", "positive_rate", "train_n", "test_n",
                     "scale_pos_weight", *evaluation.SIX_METRICS)
    if out_csv:
        stage.export_csv(out.coalesce(1), out_csv)
    return out


def horizon_sensitivity_sweep_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """The horizon sweep, also written as a CSV report into a new run folder."""
    return horizon_sensitivity(spark, root, study, BOOSTED_BEST, f"{stage.run_folder(spark, 'sweep')}/horizon_sensitivity")


def horizon_sensitivity_sweep_death_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """The horizon sweep for death alone: other events count as negatives."""
    return horizon_sensitivity(spark, root, study, BOOSTED_BEST, f"{stage.run_folder(spark, 'sweep')}/horizon_death",
                               "death_event")


def tune_each_horizon(spark: SparkSession, root: str, folder: str, study: Study = ICU_PRESET, settings: list | None = None,
                      fixed: dict = BOOSTED_BEST) -> DataFrame:
    """Per horizon the best of 15 boosted settings by cross-validation, beside the setting ``fixed``.

    ``settings`` replaces the 14 random candidates.  Every setting's mean score is written to ``folder/scores``.
    The choice rests on the train rows alone; both settings are then fitted on all of them and tested.
    """
    others = settings if settings is not None else models.sample_settings(BOOSTED_GRID, 15, study.seed)
    candidates = [fixed, *[s for s in others if s != fixed][:14]]
    study_data(spark, root, study)  # the horizons share it

    def one(h: int) -> tuple[tuple, list]:
        t = training_data(spark, root, study, h)
        refuse_overlap(t)
        folds = prepare.stratified_folds(t.train, "target", "stay_id", study.tuning_folds, study.seed)
        data = stage.stored(models.model_input(folds, t.preprocessing(), ["stay_id", "fold"], "target"), "fit-rows")
        weights = models.weights_of(t.train, "target", "boosted")
        found = models.cross_validated_auc(data, "boosted", candidates, study.tuning_folds, weights, f"{folder}/{h}", study.seed)
        areas = [area for _, area in found]
        best = max(range(len(areas)), key=lambda i: (areas[i] is not None, areas[i] or 0.0, -i))

        def tested(setting: dict) -> float | None:
            scored = fitted_on_train(t, "boosted", setting).scorer(["stay_id"])(t.test)
            area = metrics.roc_auc(stage.stored(scored, "scores"), "label", "probability").first()
            return area and area["roc_auc"]

        chosen = candidates[best]
        with ThreadPoolExecutor(max_workers=2) as pool:
            tests = pool.map(tested, (chosen, fixed))
        row = (h, chosen["n_trees"], chosen["max_depth"], chosen["rate"], chosen["subsample"], areas[best], areas[0],
               *tests, t.train.count(), t.test.count())
        return row, [(h, text, area) for text, area in found]

    # The last fits of a search keep few tasks busy, so the horizons are searched side by side.
    with ThreadPoolExecutor(max_workers=len(study.horizons)) as pool:
        rows, found = zip(*pool.map(one, sorted(study.horizons)))
    scores = [score for scores in found for score in scores]
    spark.createDataFrame(scores, "horizon_hours int, setting string, cv_roc_auc double").write.parquet(f"{folder}/scores")
    return spark.createDataFrame(list(rows), "horizon_hours int, n_trees int, max_depth int, learning_rate double, subsample double, "
                                       "cv_roc_auc double, fixed_cv_roc_auc double, test_roc_auc double, fixed_test_roc_auc double, "
                                       "train_n bigint, test_n bigint")


def tune_each_horizon_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Whether settings of its own serve a horizon better than the 24 h settings."""
    return tune_each_horizon(spark, root, stage.run_folder(spark, "horizon-tuning"), study)
