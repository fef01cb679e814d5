"""Training-set preparation jobs on the primary-horizon training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ICU_PRESET, Study
from ..functions.display import format_value, generic_label, report_label, unit_for
from ..operators import audits, prepare, readings, static
from ..operators.ranking import exact_quantiles
from ..sources.stage import stored
from .context import StudyData, study_data


#: The label that models predict unless told otherwise.
COMPOSITE = "deteriorated_composite"


class TrainingData:
    """One horizon's training table with its exact split and fitted fill values."""

    def __init__(self, data: StudyData, horizon: int | None = None, target: str = COMPOSITE):
        study = data.study
        self.data = data
        self.study = study
        self.horizon = study.primary_horizon if horizon is None else horizon
        self.target = target
        self.table = stored(data.training_table(self.horizon, target), "training-table")
        self.predictors = static.select_predictors(self.table)
        split = prepare.stratified_split(self.table, "target", "stay_id", study.test_share, study.seed)
        self.split = stored(split, "split")
        self.train = self.split.filter(F.col("split") == "train")
        self.test = self.split.filter(F.col("split") == "test")
        self._fills = None

    @property
    def fill_table(self) -> DataFrame:
        return prepare.fit_fill_values(self.train, self.predictors)

    @property
    def fills(self) -> dict:
        if self._fills is None:
            self._fills = prepare.collect_values(self.fill_table)
        return self._fills

    def prepared(self, part: str = "train") -> DataFrame:
        """Missing indicators added and NULLs filled with the train values."""
        rows = self.train if part == "train" else self.test if part == "test" else self.split
        return prepare.apply_fill(rows, self.predictors, self.fills)

    def preprocessing(self, scale: bool = False):
        """The train part's fitted preparation (fills, and scaling when asked), fitted once."""
        from ..operators import models

        key = "_prep_scaled" if scale else "_prep"
        if getattr(self, key, None) is None:
            prep = models.Preprocessing(list(self.predictors), dict(self.fills))
            if scale:
                prep = models.with_scaling(prep, self.train)
            setattr(self, key, prep)
        return getattr(self, key)

    @property
    def model_columns(self) -> list:
        return self.predictors + prepare.missing_indicator_columns(self.predictors)


def training_data(spark: SparkSession, root: str, study: Study = ICU_PRESET, horizon: int | None = None,
                  target: str = COMPOSITE) -> TrainingData:
    data = study_data(spark, root, study)
    horizon = study.primary_horizon if horizon is None else horizon
    return data.shared(("training", horizon, target), lambda: TrainingData(data, horizon, target))


def stratified_split_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Exact-size stratified train / test split of the training table."""
    return training_data(spark, root, study).split.select("stay_id", "split", "target")


def audit_split_overlap_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Subjects found in both parts of the split (must be none)."""
    return audits.split_overlap(training_data(spark, root, study).split)


def stratified_folds_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Balanced stratified folds of the train part, for tuning (k=5) and calibration (k=3)."""
    t = training_data(spark, root, study)
    parts = [
        prepare.stratified_folds(t.train, "target", "stay_id", k, study.seed).select(
            "stay_id", F.lit(k).alias("k"), "fold", "target"
        )
        for k in (study.tuning_folds, study.calibration_folds)
    ]
    return parts[0].unionByName(parts[1])


def missing_indicators_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Missing flags of every non-count predictor, before filling (long form)."""
    t = training_data(spark, root, study)
    return prepare.missing_indicators_long(t.table, "stay_id", t.predictors)


def impute_median_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Train-only fill values: exact medians, 0 for counts and all-missing columns."""
    return training_data(spark, root, study).fill_table


def class_weights_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Boosting and balanced class weights of the train part."""
    return prepare.class_weights(training_data(spark, root, study).train, "target")


def standardize_features_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Mean and population deviation (1 when 0) of every model column on the imputed train part."""
    t = training_data(spark, root, study)
    return prepare.fit_standardizer(t.prepared("train"), t.model_columns)


def sample_rows_for_explanation_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Exactly min(2000, n) test rows, chosen by seed and key."""
    t = training_data(spark, root, study)
    return prepare.sample_rows(t.test.select("stay_id"), "stay_id", study.explained_rows, study.seed)


def _display_names(spark: SparkSession, root: str, study: Study) -> DataFrame:
    preds = static.select_predictors(study_data(spark, root, study).matrix)
    names = preds + prepare.missing_indicator_columns(preds)
    return spark.createDataFrame([(n,) for n in names], "feature string")


def feature_labels_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Monitor wording and units for every predictor and its missing indicator."""
    names = _display_names(spark, root, study)
    return names.select("feature", generic_label("feature").alias("label"), unit_for("feature").alias("unit"))


def report_feature_labels_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Report wording: fixed labels for key features, generic labels otherwise."""
    names = _display_names(spark, root, study)
    return names.select("feature", report_label("feature").alias("label"))


def format_values_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Display text of every stay's window mean and count values."""
    d = study_data(spark, root, study)
    wide = readings.wide_features(d.plausible_readings, study.feature_names, ("mean", "count"))
    full = d.cohort.select("stay_id").join(wide, "stay_id", "left")
    cols = [f"{n}_{s}" for n in study.feature_names for s in ("mean", "count")]
    long = full.select("stay_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("u")).select("stay_id", "u.column", "u.value")
    return long.withColumn("shown", format_value("column", "value"))


def describe_groups(table: DataFrame, predictors: list) -> DataFrame:
    """Missingness, mean and exact quartiles of every predictor for all rows, those with target 1
    ('deteriorated') and those with target 0 ('stable').  A count that is missing was never measured and is 0."""
    value = lambda c: F.coalesce(F.col(f"`{c}`"), F.lit(0)) if c.endswith("_count") else F.col(f"`{c}`")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), value(c).cast("double").alias("value")) for c in predictors]))
    groups = F.explode(F.array(F.lit("all"), F.when(F.col("target") == 1, "deteriorated").otherwise("stable"))).alias("outcome_group")
    rows = stored(table.select("target", values.alias("v")).select("v.*", groups), "group-values")
    key = ["feature", "outcome_group"]
    sums = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_missing"), F.avg("value").alias("mean"))
    found = exact_quantiles(rows, key, "value", [0.25, 0.5, 0.75]).groupBy(*key)
    quartiles = found.agg(*[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(name)
                            for p, name in ((0.25, "q25"), (0.5, "median"), (0.75, "q75"))])
    every = table.sparkSession.createDataFrame([(c, g) for c in predictors for g in ("all", "deteriorated", "stable")], "feature string, outcome_group string")
    none = F.lit(0).cast("bigint")
    return every.join(sums, key, "left").join(quartiles, key, "left").select(
        *key, F.coalesce("n_rows", none).alias("n_rows"), F.coalesce("n_missing", none).alias("n_missing"), "mean", "q25", "median", "q75")


def describe_outcome_groups_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """The study's baseline table over all eligible stays."""
    t = training_data(spark, root, study)
    return describe_groups(t.table, t.predictors)
