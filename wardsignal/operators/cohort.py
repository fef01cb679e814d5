"""Cohort selection: each subject's first episode, kept when it lasted long enough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ICU_PRESET, Study
from ..functions.time import whole_hours_between

COHORT_COLUMNS = ["subject_id", "hadm_id", "stay_id", "first_careunit", "intime", "outtime", "los_hours"]


def first_episodes(stays: DataFrame) -> DataFrame:
    """The earliest stay per subject (ties: lowest ``stay_id``), with all its stay columns.

    Written as ``min(struct(intime, stay_id, ...))`` per subject rather than a
    ranking window: the aggregate combines map-side, so a subject holding a large
    share of all stays never lands whole in one task.
    """
    payload = F.struct("intime", "stay_id", "hadm_id", "first_careunit", "outtime")
    first = stays.groupBy("subject_id").agg(F.min(payload).alias("s"))
    return first.select(
        "subject_id",
        F.col("s.hadm_id").alias("hadm_id"),
        F.col("s.stay_id").alias("stay_id"),
        F.col("s.first_careunit").alias("first_careunit"),
        F.col("s.intime").alias("intime"),
        F.col("s.outtime").alias("outtime"),
    )


def first_episode_cohort(stays: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """First stay per subject, kept only if ``outtime`` is known and the stay lasted
    at least ``study.min_stay_hours`` whole hours.

    A short (or open) first stay removes the subject; a later stay never replaces it.
    """
    first = first_episodes(stays).withColumn("los_hours", whole_hours_between("intime", "outtime"))
    return first.filter(F.col("outtime").isNotNull() & (F.col("los_hours") >= study.min_stay_hours)).select(
        *COHORT_COLUMNS
    )


def cohort_attrition(stays: DataFrame, labels: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """Stays and subjects left after each selection step, then eligible per horizon."""
    first = first_episodes(stays).withColumn("los_hours", whole_hours_between("intime", "outtime"))
    steps = [
        (1, "all_stays", stays),
        (2, "first_stays", first),
        (3, f"min_{study.min_stay_hours}h",
         first.filter(F.col("outtime").isNotNull() & (F.col("los_hours") >= study.min_stay_hours))),
    ]
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("n_stays"),
            F.countDistinct("subject_id").alias("n_subjects"),
        ).select(F.lit(no).cast("int").alias("step_no"), F.lit(name).alias("step"), "n_stays", "n_subjects")
        for no, name, df in steps
    ]
    eligible = (
        labels.filter(F.col("eligible") == 1)
        .groupBy("horizon_hours")
        .agg(F.count(F.lit(1)).alias("n_stays"), F.countDistinct("subject_id").alias("n_subjects"))
    )
    horizon_steps = [(4 + i, h) for i, h in enumerate(sorted(study.horizons))]
    grid = labels.sparkSession.createDataFrame(
        [(no, f"eligible_{h}h", h) for no, h in horizon_steps], "step_no int, step string, horizon_hours int"
    )
    per_horizon = grid.join(eligible, "horizon_hours", "left").select(
        "step_no", "step",
        F.coalesce("n_stays", F.lit(0)).cast("bigint").alias("n_stays"),
        F.coalesce("n_subjects", F.lit(0)).cast("bigint").alias("n_subjects"),
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(per_horizon)
