"""Jobs share their results only while the source files stay as they are."""

import shutil

from tests.conftest import sf_dir
from wardsignal.plans import features
from wardsignal.plans.context import close_studies, study_data


def test_changed_table_gives_a_new_answer(spark, tmp_path):
    root = str(tmp_path / "tables")
    shutil.copytree(sf_dir("sf0.001"), root, copy_function=shutil.copyfile)
    before = features.first_episode_cohort_job(spark, root).count()
    assert before > 1 and study_data(spark, root) is study_data(spark, root)
    kept = spark.read.parquet(f"{sf_dir('sf0.001')}/icustays.parquet").toPandas()
    first = features.first_episode_cohort_job(spark, root).first()["subject_id"]
    kept[kept["subject_id"] != first].to_parquet(f"{root}/icustays.parquet", coerce_timestamps="us")
    assert features.first_episode_cohort_job(spark, root).count() == before - 1


def test_closed_studies_are_built_anew(spark):
    held = study_data(spark, sf_dir("sf0.001"))
    assert held.shared(("answer",), lambda: 1) == 1 and held.shared(("answer",), lambda: 2) == 1
    close_studies(spark)
    assert study_data(spark, sf_dir("sf0.001")) is not held
