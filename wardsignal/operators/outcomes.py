"""Outcome events and censoring-aware labels.

The prediction window for horizon H is ``(intime + obs, intime + obs + H]``, open
on the left: an instant at exactly the end of the observation window is a
feature, never an outcome.  Deaths come from the admission and are not capped at
ICU exit; drug and procedure starts must also fall at or before ``outtime``.

Because windows for all horizons share their left end, the first event for every
horizon is the first event in the widest window, kept when it falls before the
horizon's end.  So each event table is scanned, joined and reduced once, to one
row per stay, and the horizons are expanded afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ICU_PRESET, Study
from ..functions.time import add_hours

EVENT_KINDS = ("death", "vasopressor", "ventilation")

LABEL_COLUMNS_ORDER = [
    "subject_id", "stay_id", "intime", "outtime", "horizon_hours", "prediction_start", "prediction_end",
    "death_time", "vasopressor_time", "ventilation_time", "death_event", "vasopressor_event",
    "ventilation_event", "deteriorated_composite", "eligible",
]


def matching_items(items: DataFrame, pattern: str) -> DataFrame:
    """Dictionary item ids whose lower-cased label matches ``pattern``."""
    return items.filter(F.lower(F.col("label")).rlike(pattern)).select("itemid").distinct()


def match_dictionary_events(events: DataFrame, items: DataFrame, pattern: str) -> DataFrame:
    """Event rows whose item's dictionary label matches the pattern (repeated rows kept).

    A semi join against the matched item ids; the dictionary side is the small,
    fixed item catalogue.
    """
    return events.join(matching_items(items, pattern), "itemid", "left_semi")


def outcome_event_rows(inputs: DataFrame, procedures: DataFrame, items: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """``(kind, stay_id, itemid, starttime)`` for vasopressor and ventilation rows."""
    vaso = match_dictionary_events(inputs.select("stay_id", "itemid", "starttime"), items, study.vasopressor_pattern)
    vent = match_dictionary_events(procedures.select("stay_id", "itemid", "starttime"), items, study.ventilation_pattern)
    return vaso.select(F.lit("vasopressor").alias("kind"), "stay_id", "itemid", "starttime").unionByName(
        vent.select(F.lit("ventilation").alias("kind"), "stay_id", "itemid", "starttime")
    )


def first_outcome_times(
    cohort: DataFrame,
    admissions: DataFrame,
    inputs: DataFrame,
    procedures: DataFrame,
    items: DataFrame,
    study: Study = ICU_PRESET,
) -> DataFrame:
    """Per cohort stay, the first death, vasopressor and ventilation time in the widest
    prediction window (vasopressor and ventilation also at or before ``outtime``).

    One row per stay that has any event.  Each source is joined to the cohort on its
    own key, the three streams are unioned, and one aggregate (combined map-side)
    reduces them to first times.
    """
    stays = cohort.select("stay_id", "hadm_id", "intime", "outtime")
    start = add_hours("intime", study.observation_hours)
    end = add_hours("intime", study.observation_hours + study.max_horizon)

    deaths = (
        admissions.filter(F.col("deathtime").isNotNull())
        .select("hadm_id", F.col("deathtime").alias("t"))
        .join(stays, "hadm_id")
        .filter((F.col("t") > start) & (F.col("t") <= end))
        .select("stay_id", F.lit("death").alias("kind"), "t")
    )
    treated = (
        outcome_event_rows(inputs, procedures, items, study)
        .select("stay_id", "kind", F.col("starttime").alias("t"))
        .join(stays.drop("hadm_id"), "stay_id")
        .filter((F.col("t") > start) & (F.col("t") <= end) & (F.col("t") <= F.col("outtime")))
        .select("stay_id", "kind", "t")
    )
    events = deaths.unionByName(treated)
    return events.groupBy("stay_id").agg(
        *[F.min(F.when(F.col("kind") == k, F.col("t"))).alias(f"{k}_first") for k in EVENT_KINDS]
    )


def horizon_labels(cohort: DataFrame, first_times: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """Labels for every cohort stay and horizon.

    ``*_time`` is the first event inside the horizon's window, ``*_event`` its 0/1
    flag, the composite their OR, and ``eligible`` = composite OR follow-up reaching
    the window's end.  Ineligible rows stay, flagged.
    """
    horizons = F.array(*[F.lit(int(h)) for h in sorted(study.horizons)])
    base = cohort.select("subject_id", "stay_id", "intime", "outtime").join(first_times, "stay_id", "left")
    rows = base.withColumn("horizon_hours", F.explode(horizons))
    pred_end = F.col("intime") + F.make_dt_interval(F.lit(0), F.lit(study.observation_hours) + F.col("horizon_hours"))
    rows = rows.withColumn("prediction_start", add_hours("intime", study.observation_hours)).withColumn(
        "prediction_end", pred_end
    )
    for k in EVENT_KINDS:
        rows = rows.withColumn(f"{k}_time", F.when(F.col(f"{k}_first") <= F.col("prediction_end"), F.col(f"{k}_first")))
    flags = {k: F.col(f"{k}_time").isNotNull().cast("int") for k in EVENT_KINDS}
    composite = F.greatest(*flags.values())
    rows = rows.select(
        "subject_id", "stay_id", "intime", "outtime", "horizon_hours", "prediction_start", "prediction_end",
        *[f"{k}_time" for k in EVENT_KINDS],
        *[flags[k].alias(f"{k}_event") for k in EVENT_KINDS],
        composite.alias("deteriorated_composite"),
    )
    eligible = ((F.col("deteriorated_composite") == 1) | (F.col("outtime") >= F.col("prediction_end"))).cast("int")
    return rows.withColumn("eligible", F.coalesce(eligible, F.lit(0)))


def first_event_in_window(labels: DataFrame, kind: str) -> DataFrame:
    """``(stay_id, horizon_hours, event_time)`` for the rows where ``kind`` occurred."""
    return labels.filter(F.col(f"{kind}_time").isNotNull()).select(
        "stay_id", "horizon_hours", F.col(f"{kind}_time").alias("event_time")
    )


def label_summary(labels: DataFrame) -> DataFrame:
    """Per horizon: stays, eligible, excluded, positives and the positive rate among eligible."""
    elig = F.col("eligible") == 1
    agg = labels.groupBy("horizon_hours").agg(
        F.count(F.lit(1)).alias("n_base"),
        F.count_if(elig).alias("n_eligible"),
        F.count_if(elig & (F.col("deteriorated_composite") == 1)).alias("n_positive"),
    )
    return agg.select(
        F.col("horizon_hours").cast("int"),
        "n_base",
        "n_eligible",
        (F.col("n_base") - F.col("n_eligible")).alias("n_excluded"),
        "n_positive",
        F.try_divide(F.col("n_positive").cast("double"), F.col("n_eligible")).alias("positive_rate"),
    )


def training_table(features: DataFrame, labels: DataFrame, horizon: int, target: str = "deteriorated_composite") -> DataFrame:
    """Feature rows inner-joined to one horizon's eligible labels, with ``target``.

    ``target="death_event"`` trains on deaths (the column is then ``target`` too).
    """
    lab = labels.filter((F.col("horizon_hours") == horizon) & (F.col("eligible") == 1)).select(
        "stay_id", F.col(target).cast("int").alias("target")
    )
    return features.join(lab, "stay_id")


def outside_window_violations(labels: DataFrame) -> DataFrame:
    """Label rows with any event time outside its prediction window."""
    bad = None
    for k in EVENT_KINDS:
        t = F.col(f"{k}_time")
        cond = t.isNotNull() & ((t <= F.col("prediction_start")) | (t > F.col("prediction_end")))
        bad = cond if bad is None else (bad | cond)
    return labels.filter(bad)
