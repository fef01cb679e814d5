"""Physical-plan properties the jobs rely on at scale."""

from tests.conftest import sf_dir
from wardsignal.operators import readings
from wardsignal.plans.context import StudyData


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_reading_scans_push_item_filters_and_prune_columns(spark):
    d = StudyData(spark, sf_dir("sf0.001"), persist=False)
    text = _formatted(readings.reading_stats(d.plausible_readings))
    assert "In(itemid, [220045" in text and "In(itemid, [50813" in text
    assert "ReadSchema: struct<stay_id:bigint,itemid:bigint,charttime:timestamp_ntz,valuenum:double>" in text
    assert "caregiver_id" not in text and "storetime" not in text


def test_labels_scan_each_event_table_once(spark):
    d = StudyData(spark, sf_dir("sf0.001"), persist=False)
    text = _formatted(d.labels)
    scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert sum("starttime" in s and "stay_id" in s for s in scans) == 2
    assert sum("deathtime" in s for s in scans) == 1


def test_feature_matrix_stays_in_the_jvm(spark):
    d = StudyData(spark, sf_dir("sf0.001"), persist=False)
    plan = _plan(d.matrix)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
