"""Whether the published model holds for later patients than those it learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import BOOSTED_BEST, ICU_PRESET, Study
from ..operators import audits, metrics, prepare
from ..sources.stage import stored
from .modelling import calibrated_on
from .prepare import training_data


def validate_on_later_years(spark: SparkSession, root: str, study: Study = ICU_PRESET, family: str = "boosted",
                            setting: dict = BOOSTED_BEST) -> DataFrame:
    """Risk and outcome of the latest year group, overall and per care unit and gender, from a
    model that learned from the earlier groups.

    Without both classes among the earlier rows there is no model: its figures are NULL.
    """
    t = training_data(spark, root, study)
    people = t.data.table("patients", ["subject_id", "gender", "anchor_year_group"]).withColumnRenamed("gender", "_gender")
    units = t.data.cohort.select("stay_id", F.col("first_careunit").alias("_unit"))
    rows = t.table.join(people, "subject_id", "left").join(units, "stay_id")
    latest = rows.agg(F.max("anchor_year_group")).first()[0]
    is_latest = F.col("anchor_year_group").eqNullSafe(F.lit(latest))
    rows = stored(rows.withColumn("split", F.when(is_latest, "test").otherwise("train")), "years")
    overlap = audits.split_overlap(rows).first()
    if overlap["n_overlap_subjects"]:
        raise RuntimeError(f"subjects in both train and test: {overlap['sample']}")

    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    if train.select("target").distinct().count() == 2:
        fills = prepare.collect_values(prepare.fit_fill_values(train, t.predictors))
        test = calibrated_on(train, t.predictors, fills, family, setting, study).add_score(test, "risk")
    else:
        test = test.withColumn("risk", F.lit(None).cast("double"))
    return by_subgroup(stored(test.select("target", "risk", "_unit", "_gender"), "scores"), study.threshold)


def by_subgroup(scored: DataFrame, threshold: float) -> DataFrame:
    """Counts, mean risk, recall and ROC-AUC of all rows and of each care unit and gender."""
    groups = F.array(*[
        F.struct(F.lit(name).alias("attribute"), level.alias("level"))
        for name, level in (("all", F.lit("all")), ("first_careunit", F.col("_unit")), ("gender", F.col("_gender")))
    ])
    rows = scored.select("target", "risk", F.explode(groups).alias("g")).select("g.*", "target", "risk")
    rows = rows.filter(F.col("level").isNotNull())
    positive = F.col("target") == 1
    caught = F.count_if(positive & (F.col("risk") >= threshold)) / F.greatest(F.count_if(positive), F.lit(1))
    sums = rows.groupBy("attribute", "level").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(positive).alias("n_positives"),
        F.avg(F.col("target").cast("double")).alias("observed_rate"),
        F.avg("risk").alias("mean_risk"),
        F.when(F.count("risk") > 0, caught).alias("recall"),
    )
    auc = metrics.roc_auc(rows.filter(F.col("risk").isNotNull()), "target", "risk", ["attribute", "level"])
    return sums.join(auc.select("attribute", "level", "roc_auc"), ["attribute", "level"], "left")


def validate_on_later_years_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """The boosted model trained on earlier year groups, tested on the latest."""
    return validate_on_later_years(spark, root, study)
