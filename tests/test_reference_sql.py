"""Each job with a reference SQL statement returns the same rows as DuckDB does."""

import pytest

from tests.conftest import sf_dir
from tests.oracle import duck
from wardsignal.plans import labels, sketches
from wardsignal.plans.reference_sql import reference_sql

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module")
def connections():
    return {f: duck(sf_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_subject_sketch_within_five_percent(spark, connections, folder):
    got = {r["first_careunit"]: r for r in sketches.approx_distinct_subjects_per_unit_job(spark, sf_dir(folder)).collect()}
    want = connections[folder].execute(reference_sql("approx_distinct_subjects_per_unit")).fetchall()
    assert len(got) == len(want)
    for unit, n_stays, subjects in want:
        assert got[unit]["n_stays"] == n_stays
        assert abs(got[unit]["subjects"] - subjects) <= 0.05 * subjects


VITAL_RANGES = {
    220045: ("heart_rate", 20, 250), 220179: ("sbp", 40, 260), 220180: ("dbp", 20, 200),
    220210: ("resp_rate", 4, 60), 220277: ("spo2", 50, 100), 223761: ("temperature_f", 85, 110),
    220739: ("gcs_eye", 1, 4), 223900: ("gcs_verbal", 1, 5), 223901: ("gcs_motor", 1, 6),
}


@pytest.mark.parametrize("folder", FOLDERS)
def test_reading_quantile_sketch_rank_error(spark, connections, folder):
    con = connections[folder]
    got = {r["feature_name"]: r for r in sketches.approx_reading_quantiles_job(spark, sf_dir(folder)).collect()}
    for itemid, (name, lo, hi) in VITAL_RANGES.items():
        vals = sorted(v for (v,) in con.execute(
            f"SELECT valuenum FROM chartevents WHERE itemid = {itemid} AND valuenum BETWEEN {lo} AND {hi}").fetchall())
        if not vals:
            assert name not in got
            continue
        n = len(vals)
        assert got[name]["n"] == n
        for p, col in ((25, "p25"), (50, "p50"), (75, "p75"), (90, "p90")):
            v = got[name][col]
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            target = p / 100 * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1, (name, col)
