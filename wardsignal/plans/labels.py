"""Outcome and label jobs over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ICU_PRESET, Study
from ..operators import outcomes
from ..sources import stage
from .context import study_data


def match_dictionary_events_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Infusion rows labelled as vasopressors and procedure rows labelled as ventilation."""
    d = study_data(spark, root, study)
    return outcomes.outcome_event_rows(
        d.table("inputevents", ["stay_id", "itemid", "starttime"]),
        d.table("procedureevents", ["stay_id", "itemid", "starttime"]),
        d.table("d_items", ["itemid", "label"]),
        study,
    )


def build_horizon_labels(spark: SparkSession, root: str, out_dir: str, study: Study = ICU_PRESET) -> DataFrame:
    """Censoring-aware labels for every cohort stay and horizon, checked and stored.

    Raises when an event time lies outside its prediction window, prints the
    per-horizon base, eligible and positive counts, and writes the table (with the
    window settings) to ``out_dir``.
    """
    labels = study_data(spark, root, study).labels.select(*outcomes.LABEL_COLUMNS_ORDER)
    bad = outcomes.outside_window_violations(labels).select("stay_id", "horizon_hours").limit(10).collect()
    if bad:
        raise RuntimeError(f"event times outside their prediction window, e.g. {bad}")
    for r in outcomes.label_summary(labels).orderBy("horizon_hours").collect():
        print(f"{r['horizon_hours']} h labels: {r['n_base']} stays, {r['n_eligible']} eligible, {r['n_positive']} positive")
    stage.write_stage(labels, f"{out_dir}/horizon_labels", study.window_settings(), overwrite=True)
    return labels


def build_horizon_labels_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """The checked labels, stored in a new run folder below the shared checkpoint folder."""
    return build_horizon_labels(spark, root, stage.run_folder(spark, "labels"), study)


def first_death_in_window_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """First in-window death per (stay, horizon); stays without one are absent."""
    return outcomes.first_event_in_window(study_data(spark, root, study).labels, "death")


def first_vasopressor_in_window_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """First in-window vasopressor start per (stay, horizon)."""
    return outcomes.first_event_in_window(study_data(spark, root, study).labels, "vasopressor")


def first_ventilation_in_window_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """First in-window ventilation start per (stay, horizon)."""
    return outcomes.first_event_in_window(study_data(spark, root, study).labels, "ventilation")


def censored_labels_24h_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Primary-horizon outcome flags, composite and eligibility for every cohort stay."""
    labels = study_data(spark, root, study).labels
    return labels.filter(F.col("horizon_hours") == study.primary_horizon).select(
        "stay_id", "death_event", "vasopressor_event", "ventilation_event", "deteriorated_composite", "eligible"
    )


def label_summary_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Per horizon: base, eligible, excluded, positives and positive rate."""
    return outcomes.label_summary(study_data(spark, root, study).labels)


def training_table_job(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> DataFrame:
    """Feature rows joined to the primary horizon's eligible labels (target = composite)."""
    t = study_data(spark, root, study).training_table()
    return t.select("stay_id", "subject_id", "heart_rate_mean", "lactate_max", "gender", "age", "target")
