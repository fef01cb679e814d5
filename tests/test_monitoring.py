"""The monitor's jobs on a published model with few and small trees."""

import math
import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from wardsignal.operators import models
from wardsignal.plans import modelling, prepare

SMALL = {"n_trees": 3, "max_depth": 2, "rate": 0.3, "subsample": 0.85}


@pytest.fixture(scope="module")
def root():
    return sf_dir("sf0.01")


def test_each_horizon_keeps_the_better_setting(spark, root, tmp_path):
    other = SMALL | {"max_depth": 1}
    rows = modelling.tune_each_horizon(spark, root, str(tmp_path), settings=[other, SMALL], fixed=SMALL).collect()
    assert [r["horizon_hours"] for r in rows] == [24, 36, 48]
    scores = {(r["horizon_hours"], r["setting"]): r["cv_roc_auc"] for r in spark.read.parquet(str(tmp_path / "scores")).collect()}
    for r in rows:
        mine = [scores[r["horizon_hours"], models.setting_text(s)] for s in (SMALL, other)]
        assert (r["cv_roc_auc"], r["fixed_cv_roc_auc"]) == (max(mine), mine[0])


def test_outcome_groups_equal_pandas(spark):
    rng = np.random.default_rng(6)
    frame = pd.DataFrame({"target": rng.integers(0, 2, 41), "a b": rng.normal(size=41), "x_count": rng.integers(0, 5, 41).astype(float), "none": np.nan})
    frame.loc[::4, ["a b", "x_count"]] = np.nan
    table = spark.createDataFrame(frame).select("target", *[F.nanvl(F.col(f"`{c}`"), F.lit(None)).alias(c) for c in frame.columns[1:]])
    rows = prepare.describe_groups(table, ["a b", "x_count", "none"]).collect()
    assert len(rows) == 9
    for r in rows:
        part = frame if r["outcome_group"] == "all" else frame[frame["target"] == (r["outcome_group"] == "deteriorated")]
        values = part[r["feature"]].fillna(0) if r["feature"] == "x_count" else part[r["feature"]]
        assert (r["n_rows"], r["n_missing"]) == (len(part), values.isna().sum())
        want = [values.mean(), *values.quantile([0.25, 0.5, 0.75])]
        got = [np.nan if r[c] is None else r[c] for c in ("mean", "q25", "median", "q75")]
        assert got == pytest.approx(want, nan_ok=True)


class Reached(Exception):
    """Ends a job once all its fits have begun."""


def _begun_together(n):
    """Takes the place of a step that ``n`` threads must have reached before one of them goes on."""
    together = threading.Barrier(n, timeout=90)

    def wait(*args):
        together.wait()
        raise Reached

    return wait


def test_horizons_are_searched_side_by_side(spark, root, tmp_path, monkeypatch):
    monkeypatch.setattr(modelling, "refuse_overlap", _begun_together(3))
    with pytest.raises(Reached):
        modelling.tune_each_horizon(spark, root, str(tmp_path), settings=[SMALL], fixed=SMALL)
