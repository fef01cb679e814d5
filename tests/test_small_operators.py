"""Operators with a short rule each, on small rows."""

import numpy as np
import pytest
from pyspark.sql.types import StructType

from wardsignal.operators import  prepare, readings, static
from wardsignal.sources import stage


def test_report_as_csv_reads_back(spark, tmp_path):
    rows = [(24, 0.5, "a, \"b\""), (36, None, None)]
    schema = StructType.fromDDL("h int, rate double, name string")
    df = spark.createDataFrame(rows, schema)
    stage.export_csv(df.coalesce(1), str(tmp_path / "report"))
    assert sorted(map(tuple, stage.read_csv(spark, str(tmp_path / "report"), schema).collect())) == rows
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        stage.export_csv(df, str(tmp_path / "report"))


def test_predictors_are_numbers_but_no_ids_or_labels(spark):
    df = spark.createDataFrame([], "stay_id long, subject_id long, age long, flag boolean, unit string, hr double, target int, death_event int")
    assert static.select_predictors(df) == ["age", "flag", "hr"]


def test_missing_flags_leave_counts_out(spark):
    df = spark.createDataFrame([(1, None, 2.0, None), (2, 3.0, None, 1)], "stay_id long, a double, b double, a_count int")
    got = {(r["stay_id"], r["indicator"]): r["missing"] for r in prepare.missing_indicators_long(df, "stay_id", ["a", "b", "a_count"]).collect()}
    assert got == {(1, "a_missing"): 1, (1, "b_missing"): 0, (2, "a_missing"): 0, (2, "b_missing"): 1}


def test_class_weights(spark):
    weights = lambda labels: {(r["scheme"], r["target"]): r["weight"] for r in prepare.class_weights(
        spark.createDataFrame([(v,) for v in labels], "target int"), "target").collect()}
    assert weights([1, 0, 0, 0]) == pytest.approx({("boosting", 0): 1, ("boosting", 1): 3, ("balanced", 0): 4 / 6, ("balanced", 1): 2})
    alone = weights([0, 0])
    assert alone["boosting", 1] == 2 and alone["balanced", 0] == 0.5 and alone["balanced", 1] is None


def test_standardised_columns_have_mean_0_and_deviation_1(spark):
    x = np.random.default_rng(2).normal(5, 3, size=50)
    df = spark.createDataFrame([(i, float(v), 7.0) for i, v in enumerate(x)], "id long, x double, same double")
    fitted = {r["column"]: (r["mean"], r["scale"]) for r in prepare.fit_standardizer(df, ["x", "same"]).collect()}
    assert fitted["x"] == pytest.approx((x.mean(), x.std())) and fitted["same"] == (7.0, 1.0)
    got = [r["x"] for r in prepare.apply_standardizer(df, fitted).orderBy("id").collect()]
    assert got == pytest.approx((x - x.mean()) / x.std())


def test_sample_is_exact_and_does_not_depend_on_partitions(spark):
    df = spark.range(500).withColumnRenamed("id", "stay_id")
    draw = lambda parts, n, seed=42: {r[0] for r in prepare.sample_rows(df.repartition(parts), "stay_id", n, seed).collect()}
    assert len(draw(3, 120)) == 120 and draw(3, 120) == draw(7, 120) != draw(3, 120, 1)
    assert len(draw(3, 900)) == 500


@pytest.fixture
def attributions(spark):
    strength = {"sbp_min": 6, "hr_count": 5, "lactate_mean": 4, "age": 3, "hr_mean_missing": 2, "resp_rate_max": 1}
    rows = [(s, f, float(s), s * float(v)) for f, v in strength.items() for s in (1, -1)]
    return spark.createDataFrame(rows, "stay_id long, feature string, value double, attribution double")


def test_wide_features_meet_each_reading_with_its_own_feature_only(spark, capsys):
    rows = [(1, "hr", 1, 80.0), (1, "hr", 2, 90.0), (1, "hr", 2, 70.0), (1, "sbp", 1, 120.0), (2, "sbp", 3, 100.0)]
    wide = readings.wide_features(spark.createDataFrame(rows, "stay_id long, feature_name string, charttime int, valuenum double"), ["hr", "sbp", "dbp"])
    got = {r["stay_id"]: r.asDict() for r in wide.collect()}
    of = lambda stay, name: [got[stay][f"{name}_{s}"] for s in ("mean", "min", "max", "count", "last")]
    assert of(1, "hr") == [80.0, 70.0, 90.0, 3, 90.0] and of(1, "sbp") == [120.0, 120.0, 120.0, 1, 120.0]
    assert of(2, "sbp") == [100.0, 100.0, 100.0, 1, 100.0] and of(2, "hr") == of(1, "dbp") == [None] * 5
    # No test of every feature's name for every reading, and one shuffle.
    wide.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[-1]
    assert "CASE WHEN" not in plan and plan.count("Exchange") == 1
