"""Cohort and feature jobs over a folder of source tables.

Each job takes ``(spark, root)`` where ``root`` holds one Parquet file per table
and returns a lazy DataFrame.  Jobs that stage data take an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ICU_PRESET, Study
from ..operators import cohort as cohort_ops
from ..operators import readings, static
from ..sources.tables import scan_sources
from .context import study_data


def scan_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Row and NULL-key counts of the eight source tables, read with declared schemas."""
    return scan_sources(spark, root)


def first_episode_cohort_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Each subject's first ICU stay, kept when it lasted at least the minimum whole hours."""
    return study_data(spark, root, study).cohort


def cohort_attrition_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Stays and subjects through cohort selection and labelling."""
    d = study_data(spark, root, study)
    return cohort_ops.cohort_attrition(d.stays, d.labels, study)


def decode_feature_items_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Chart and lab readings of the feature items with a numeric value, named by feature."""
    return study_data(spark, root, study).decoded


def drop_implausible_readings_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Decoded readings inside their feature's inclusive plausible range."""
    return readings.drop_implausible(study_data(spark, root, study).decoded, study)


def implausible_drop_report_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Per feature: decoded readings and those dropped as implausible."""
    return readings.implausible_drop_report(study_data(spark, root, study).decoded, study)


def window_vital_readings_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Vital readings of cohort stays in the closed observation window."""
    return study_data(spark, root, study).window_vitals


def window_lab_readings_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Lab readings joined through the admission, in the stay's observation window."""
    return study_data(spark, root, study).window_labs


def reading_stats_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """mean / min / max / count / last of plausible window readings per (stay, feature)."""
    return readings.reading_stats(study_data(spark, root, study).plausible_readings)


def latest_reading_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Last plausible window reading per (stay, feature)."""
    return readings.latest_reading(study_data(spark, root, study).plausible_readings)


def hourly_sequences_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Every cohort stay's first hours as hourly steps of all features."""
    d = study_data(spark, root, study)
    return readings.hourly_sequences(d.plausible_readings, d.cohort, study)


def pivot_reading_features_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Wide ``<feature>_<stat>`` statistics for every cohort stay (NULL when unmeasured)."""
    d = study_data(spark, root, study)
    wide = readings.wide_features(d.plausible_readings, study.feature_names)
    return d.cohort.select("stay_id").join(wide, "stay_id", "left").select(
        "stay_id", *static.matrix_statistic_columns(study)
    )


def shock_index_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Last window heart rate over last window systolic pressure, per cohort stay."""
    d = study_data(spark, root, study)
    hr_sbp = d.plausible_readings.filter(F.col("feature_name").isin("heart_rate", "sbp"))
    wide = readings.wide_features(hr_sbp, ["heart_rate", "sbp"], ("last",))
    return (
        d.cohort.select("stay_id")
        .join(wide, "stay_id", "left")
        .select("stay_id", "heart_rate_last", "sbp_last", static.ratio("heart_rate_last", "sbp_last").alias("shock_index"))
    )


def encode_gender_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """1 for recorded gender 'M', else 0, per cohort stay with a patient row."""
    d = study_data(spark, root, study)
    patients = d.table("patients", ["subject_id", "gender"])
    return d.cohort.select("stay_id", "subject_id").join(patients, "subject_id").select(
        "stay_id", static.binary_flag("gender", "M").alias("gender")
    )


def static_attributes_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Gender, age, admission type and care unit per cohort stay."""
    return study_data(spark, root, study).statics


def one_hot_categories_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Long-form one-hot flags of care unit and admission type per cohort stay."""
    d = study_data(spark, root, study)
    adm = d.table("admissions", ["hadm_id", "admission_type"])
    stays = d.cohort.select("stay_id", "hadm_id", "first_careunit").join(adm, "hadm_id", "left")
    return static.one_hot_long(stays)


def diagnosis_placeholder_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """``n_diagnoses = 0`` for every cohort stay: untimed diagnoses would leak the future."""
    return study_data(spark, root, study).cohort.select("stay_id", F.lit(0).alias("n_diagnoses"))


def build_feature_matrix_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """The full wide feature matrix (statistics, statics, placeholder, shock index, one-hot)."""
    return study_data(spark, root, study).matrix


def assemble_feature_matrix_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Every cohort stay with its wide statistics and static attributes (selected columns)."""
    m = study_data(spark, root, study).matrix_raw_categories
    return m.select(
        "stay_id", "subject_id", "heart_rate_mean", "sbp_last", "lactate_max", "lactate_count", "gender", "age",
        "admission_type", "first_careunit",
    )


def select_predictors_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """The model's predictor columns of the feature matrix, in matrix order."""
    return static.predictor_table(study_data(spark, root, study).matrix)


def reading_offset_profile_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Offset range and out-of-window / unmapped counts of staged window readings.

    Raises when any staged reading is outside its window or has no cohort stay.
    """
    d = study_data(spark, root, study)
    vit = readings.offset_profile(d.window_vitals, d.cohort, "stay_id", study).select(F.lit("vital").alias("source"), "*")
    lab = readings.offset_profile(d.window_labs, d.cohort, "stay_id", study).select(F.lit("lab").alias("source"), "*")
    out = vit.unionByName(lab)
    bad = out.filter((F.col("n_outside") > 0) | (F.col("n_unmapped") > 0)).collect()
    if bad:
        raise RuntimeError(f"window readings outside the observation window: {bad}")
    return out
