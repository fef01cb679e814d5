"""Tuned, stored and explained models, with few and small trees."""

import os
import threading

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from wardsignal.plans import context, modelling, validation

SMALL = {"n_trees": 3, "max_depth": 2, "rate": 0.3, "subsample": 1.0}
DONE_BEFORE = ["extraction", "features", "feature_audit", "labels", "horizon_sweep", "label_audit", "training"]


@pytest.fixture(scope="module")
def root():
    return sf_dir("sf0.01")


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("training") / "best")


def test_later_years_by_subgroup(spark, root):
    rows = validation.validate_on_later_years(spark, root, setting=SMALL).collect()
    by = {(r["attribute"], r["level"]): r for r in rows}
    everyone = by["all", "all"]
    assert sum(r["n_rows"] for r in rows if r["attribute"] == "first_careunit") == everyone["n_rows"]
    assert all(r["observed_rate"] == pytest.approx(r["n_positives"] / r["n_rows"]) for r in rows)
    assert all(0 <= r["mean_risk"] <= 1 and 0 <= r["recall"] <= 1 for r in rows)


def test_sweep_for_death_keeps_every_horizon(spark, root):
    rows = modelling.horizon_sensitivity(spark, root, setting=SMALL, target="death_event").collect()
    eligible = context.study_data(spark, root).labels.filter("eligible = 1").groupBy("horizon_hours")
    want = {r["horizon_hours"]: (r["n"], r["deaths"]) for r in eligible.agg(
        F.count("stay_id").alias("n"), F.sum("death_event").alias("deaths")).collect()}
    assert [r["horizon_hours"] for r in rows] == [24, 36, 48]
    assert {r["horizon_hours"]: (r["cohort_n"], round(r["positive_rate"] * r["cohort_n"])) for r in rows} == want
