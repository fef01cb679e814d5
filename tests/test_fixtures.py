"""Hand-built cases for window bounds, censoring and the small worked examples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardsignal.config import ICU_PRESET
from wardsignal.operators import cohort, outcomes, readings, static

ORIGIN = dt.datetime(2150, 1, 1)


def at(hours: float) -> dt.datetime:
    return ORIGIN + dt.timedelta(hours=hours)


STAYS_SCHEMA = "subject_id long, hadm_id long, stay_id long, first_careunit string, last_careunit string, intime timestamp_ntz, outtime timestamp_ntz"


@pytest.fixture(scope="module")
def label_case(spark):
    stays = spark.createDataFrame([
        (1, 11, 101, "MICU", "MICU", at(0), at(60)),
        (1, 12, 102, "MICU", "MICU", at(200), at(260)),
        (2, 21, 201, "SICU", "SICU", at(0), at(11.98)),
        (2, 22, 202, "SICU", "SICU", at(100), at(160)),
        (3, 31, 301, "CCU", "CCU", at(0), at(12)),
        (4, 41, 401, "CCU", "CCU", at(0), at(20)),
        (5, 51, 501, "CCU", "CCU", at(0), at(30)),
        (6, 61, 601, "CCU", "CCU", at(0), at(60)),
        (7, 71, 701, "CCU", "CCU", at(0), at(60)),
        (8, 81, 801, "CCU", "CCU", at(0), None),
    ], STAYS_SCHEMA)
    admissions = spark.createDataFrame([(31, at(20)), (41, None)], "hadm_id long, deathtime timestamp_ntz")
    items = spark.createDataFrame([
        (1, "Norepinephrine"), (2, "Non-invasive Ventilation"), (3, "Invasive Ventilation"), (4, "Saline"),
    ], "itemid long, label string")
    inputs = spark.createDataFrame([
        (101, 1, at(6)), (401, 1, at(25)), (701, 1, at(31)), (701, 4, at(8)),
    ], "stay_id long, itemid long, starttime timestamp_ntz")
    procs = spark.createDataFrame([(601, 2, at(30)), (601, 2, at(30))], "stay_id long, itemid long, starttime timestamp_ntz")
    coh = cohort.first_episode_cohort(stays)
    first = outcomes.first_outcome_times(coh, admissions, inputs, procs, items)
    labels = outcomes.horizon_labels(coh, first)
    return coh, {(r["stay_id"], r["horizon_hours"]): r for r in labels.collect()}


def test_cohort_keeps_first_long_stays_only(label_case):
    coh, _ = label_case
    got = sorted(r["stay_id"] for r in coh.collect())
    assert got == [101, 301, 401, 501, 601, 701]


@pytest.mark.parametrize("stay,expected", [
    (101, {24: (0, 1), 36: (0, 1), 48: (0, 1)}),   # event exactly at hour 6 is not an outcome
    (301, {24: (1, 1), 36: (1, 1), 48: (1, 1)}),   # death after ICU exit still counts
    (401, {24: (0, 0), 36: (0, 0), 48: (0, 0)}),   # infusion after exit is capped, so censored
    (501, {24: (0, 1), 36: (0, 0), 48: (0, 0)}),   # follow-up ends exactly on the 24 h bound
    (601, {24: (1, 1), 36: (1, 1), 48: (1, 1)}),   # non-invasive ventilation matches the pattern
    (701, {24: (0, 1), 36: (1, 1), 48: (1, 1)}),   # event at hour 31 depends on the horizon
])
def test_composite_and_eligibility(label_case, stay, expected):
    _, rows = label_case
    for h, (comp, elig) in expected.items():
        r = rows[(stay, h)]
        assert (r["deteriorated_composite"], r["eligible"]) == (comp, elig), (stay, h)


def test_positives_only_grow_with_horizon(label_case):
    _, rows = label_case
    for stay in {k[0] for k in rows}:
        flags = [rows[(stay, h)]["deteriorated_composite"] for h in (24, 36, 48)]
        assert flags == sorted(flags)


def test_window_statistics_worked_example(spark):
    coh = spark.createDataFrame([(1, 11, 101, "MICU", at(0), at(60), 60)],
                                "subject_id long, hadm_id long, stay_id long, first_careunit string, intime timestamp_ntz, outtime timestamp_ntz, los_hours long")
    sec = 1 / 3600
    chart = spark.createDataFrame([
        (101, 220045, at(-sec), 70.0), (101, 220045, at(0), 80.0), (101, 220045, at(3), 251.0),
        (101, 220045, at(4), None), (101, 220045, at(6), 100.0), (101, 220045, at(6 + sec), 120.0),
        (101, 220179, at(1), 40.0), (101, 220179, at(2), 125.0),
        (999, 220045, at(1), 90.0),  # a reading of a stay outside the cohort
    ], "stay_id long, itemid long, charttime timestamp_ntz, valuenum double")
    vit = readings.drop_implausible(readings.window_vitals(chart, coh))
    stats = {r["feature_name"]: r for r in readings.reading_stats(vit).collect()}
    hr = stats["heart_rate"]
    assert (hr["mean"], hr["min"], hr["max"], hr["count"], hr["last"]) == (90.0, 80.0, 100.0, 2, 100.0)
    assert stats["sbp"]["count"] == 2
    wide = readings.wide_features(vit, ["heart_rate", "sbp"]).select(
        static.ratio("heart_rate_last", "sbp_last").alias("si")).first()
    assert wide["si"] == pytest.approx(0.8)


def test_last_value_tie_takes_highest(spark):
    rows = spark.createDataFrame([(1, "hr", at(1), 70.0), (1, "hr", at(1), 90.0), (1, "hr", at(0), 99.0)],
                                 "stay_id long, feature_name string, charttime timestamp_ntz, valuenum double")
    assert readings.reading_stats(rows).first()["last"] == 90.0


def test_unmeasured_stay_keeps_a_row_with_null_counts(spark):
    coh = spark.createDataFrame([(5, 51, 501, "CCU", at(0), at(30), 30)],
                                "subject_id long, hadm_id long, stay_id long, first_careunit string, intime timestamp_ntz, outtime timestamp_ntz, los_hours long")
    empty = spark.createDataFrame([], "stay_id long, feature_name string, charttime timestamp_ntz, valuenum double")
    statics = spark.createDataFrame([(501, "M", 60, "URGENT")], "stay_id long, gender string, age long, admission_type string")
    m = static.feature_matrix(coh, empty, statics).first()
    assert m["heart_rate_count"] is None and m["heart_rate_mean"] is None
    assert m["gender"] == 1 and m["n_diagnoses"] == 0 and m["shock_index"] is None


def test_implausible_values_are_dropped_not_clamped(spark):
    rows = spark.createDataFrame([(1, "heart_rate", at(0), v) for v in (19.9, 20.0, 250.0, 250.1)] +
                                 [(1, "unknown", at(0), -5.0)],
                                 "stay_id long, feature_name string, charttime timestamp_ntz, valuenum double")
    kept = sorted((r["feature_name"], r["valuenum"]) for r in readings.drop_implausible(rows).collect())
    assert kept == [("heart_rate", 20.0), ("heart_rate", 250.0), ("unknown", -5.0)]


def test_gender_flag_and_one_hot_levels(spark):
    df = spark.createDataFrame([(1, "M", "A"), (2, "m", "A "), (3, None, None)], "stay_id long, gender string, admission_type string")
    flags = {r["stay_id"]: r["g"] for r in df.select("stay_id", static.binary_flag("gender", "M").alias("g")).collect()}
    assert flags == {1: 1, 2: 0, 3: 0}
    long = static.one_hot_long(df.withColumn("first_careunit", F.lit("X")))
    per_stay = {}
    for r in long.collect():
        per_stay.setdefault(r["stay_id"], {})[r["column"]] = r["flag"]
    assert per_stay[3]["admission_type_A"] == 0 and per_stay[3]["admission_type_A "] == 0
    assert per_stay[2]["admission_type_A "] == 1 and per_stay[2]["admission_type_A"] == 0


def test_study_preset_windows():
    assert ICU_PRESET.window_settings() == {
        "observation_window_hours": 6, "prediction_window_hours": 24,
        "prediction_start_hour": 6, "prediction_end_hour": 30,
    }
