"""Audits pass on clean input and fail on planted violations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from wardsignal.operators import audits, outcomes
from wardsignal.sources import stage

ORIGIN = dt.datetime(2150, 1, 1)


def at(hours: float) -> dt.datetime:
    return ORIGIN + dt.timedelta(hours=hours)


def _status(df):
    return {r["status"] for r in df.collect()}


@pytest.fixture(scope="module")
def cohort(spark):
    return spark.createDataFrame([(1, 11, 101, at(0)), (2, 21, 201, at(0))],
                                 "subject_id long, hadm_id long, stay_id long, intime timestamp_ntz")


def test_reading_window_passes_and_fails(spark, cohort):
    ok = spark.createDataFrame([(101, at(0)), (201, at(6))], "stay_id long, charttime timestamp_ntz")
    assert _status(audits.audit_reading_window(ok, cohort)) == {"PASS"}
    late = ok.unionByName(spark.createDataFrame([(101, at(7))], "stay_id long, charttime timestamp_ntz"))
    assert _status(audits.audit_reading_window(late, cohort)) == {"FAIL"}
    orphan = ok.unionByName(spark.createDataFrame([(999, at(1))], "stay_id long, charttime timestamp_ntz"))
    assert _status(audits.audit_reading_window(orphan, cohort)) == {"FAIL"}
    empty = ok.limit(0)
    assert _status(audits.audit_reading_window(empty, cohort)) == {"FAIL"}


def test_predictor_columns_flag_outcome_names_and_types(spark):
    m = spark.createDataFrame([(1, 2, 1.0, 0, "x")], "stay_id long, subject_id long, hr_mean double, death_flag int, unit string")
    flags = {r["column"]: r for r in audits.predictor_column_flags(m).collect()}
    assert flags["death_flag"]["status"] == "FAIL" and flags["death_flag"]["forbidden_name"] == 1
    assert flags["unit"]["bad_type"] == 1 and flags["hr_mean"]["status"] == "PASS"
    assert flags["stay_id"]["status"] == "PASS"


def test_one_episode_and_placeholder(spark, cohort):
    assert _status(audits.one_episode(cohort)) == {"PASS"}
    assert _status(audits.one_episode(cohort.unionByName(cohort))) == {"FAIL"}
    zero = cohort.select("stay_id", F.lit(0).alias("n_diagnoses"))
    assert _status(audits.placeholder(zero)) == {"PASS"}
    assert _status(audits.placeholder(zero.withColumn("n_diagnoses", F.lit(3)))) == {"FAIL"}
    assert _status(audits.placeholder(cohort)) == {"PASS"}
    assert _status(audits.placeholder(zero.withColumn("n_diagnoses", F.lit(None).cast("int")))) == {"FAIL"}


def _labels(spark, death_hour, composite):
    return spark.createDataFrame(
        [(1, 101, at(0), at(60), 24, at(6), at(30), at(death_hour) if death_hour is not None else None, None, None,
          1 if death_hour is not None else 0, 0, 0, composite, 1)],
        "subject_id long, stay_id long, intime timestamp_ntz, outtime timestamp_ntz, horizon_hours int, "
        "prediction_start timestamp_ntz, prediction_end timestamp_ntz, death_time timestamp_ntz, "
        "vasopressor_time timestamp_ntz, ventilation_time timestamp_ntz, death_event int, vasopressor_event int, "
        "ventilation_event int, deteriorated_composite int, eligible int",
    )


def test_label_window_and_composite(spark):
    good = _labels(spark, 20, 1)
    assert _status(audits.label_window(good, (24,))) == {"PASS"}
    at_start = _labels(spark, 6, 1)
    assert "FAIL" in _status(audits.label_window(at_start, (24,)))
    assert outcomes.outside_window_violations(at_start).count() == 1
    assert _status(audits.audit_composite(good)) == {"PASS"}
    assert _status(audits.audit_composite(_labels(spark, 20, 0))) == {"FAIL"}


def test_label_separation(spark):
    labels = _labels(spark, 20, 1)
    clean = spark.createDataFrame([(101, 1.0)], "stay_id long, hr double")
    assert _status(audits.label_separation(clean, labels, 24)) == {"PASS"}
    leaky = clean.withColumn("deteriorated_composite", F.lit(1))
    assert _status(audits.label_separation(leaky, labels, 24)) == {"FAIL"}
    assert audits.label_separation(clean, None, 24) is None


def test_split_overlap(spark):
    split = spark.createDataFrame([(1, "train"), (1, "test"), (2, "train")], "subject_id long, split string")
    r = audits.split_overlap(split).first()
    assert r["n_overlap_subjects"] == 1 and r["status"] == "FAIL" and list(r["sample"]) == [1]
    r = audits.split_overlap(split.filter(F.col("subject_id") == 2)).first()
    assert r["n_overlap_subjects"] == 0 and list(r["sample"]) == []


def test_stage_refuses_other_window(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.0)], "stay_id long, v double")
    path = str(tmp_path / "stage")
    stage.write_stage(df, path, {"observation_window_hours": 6})
    assert stage.read_stage(spark, path, 6).count() == 1
    with pytest.raises(stage.WindowMismatch):
        stage.read_stage(spark, path, 12)
    plain = str(tmp_path / "plain")
    df.write.parquet(plain)
    with pytest.raises(stage.WindowMismatch):
        stage.read_stage(spark, plain, 6)
