"""Shared lazy building blocks of the jobs over one source folder.

``StudyData`` reads the raw tables once and exposes the derived
DataFrames (cohort, window readings, feature matrix, labels ...) as lazily built
properties, so the jobs compose one Catalyst plan from the same definitions
instead of repeating them.

The one-row-per-stay tables every later job starts from (cohort, feature matrix,
labels) and the plausible window readings are persisted (memory, spilling to
disk): each is computed once instead of once per consuming job.  A lost cached
block is recomputed from its lineage, which is deterministic.  ``study_data`` hands
the same object to every job while the source files stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from threading import Lock, RLock

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ICU_PRESET, Study
from ..operators import cohort as cohort_ops
from ..operators import outcomes, readings, static
from ..session import ensure_job_settings
from ..sources.tables import files_state, read_table


class StudyData:
    def __init__(self, spark: SparkSession, root: str, study: Study = ICU_PRESET, persist: bool = True):
        self.spark = spark
        self.root = root
        self.study = study
        self.persist = persist
        self._kept: list = []
        self._results: dict = {}
        self._locks: dict = {}
        self._guard = Lock()

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` persisted until ``close``."""
        if not self.persist:
            return df
        self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def shared(self, key: tuple, build: Callable):
        """What ``build`` returns, built once per key; other keys can be built meanwhile."""
        with self._guard:
            lock = self._locks.setdefault(key, RLock())
        with lock:
            if key not in self._results:
                self._results[key] = build()
            return self._results[key]

    def close(self) -> None:
        """Gives up all kept tables and shared results."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()
        self._results.clear()

    def table(self, name: str, columns: list | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)

    @cached_property
    def stays(self) -> DataFrame:
        return self.table("icustays")

    @cached_property
    def cohort(self) -> DataFrame:
        return self.keep(cohort_ops.first_episode_cohort(self.stays, self.study))

    @cached_property
    def window_vitals(self) -> DataFrame:
        return readings.window_vitals(
            self.table("chartevents", ["stay_id", "itemid", "charttime", "valuenum"]), self.cohort, self.study
        )

    @cached_property
    def window_labs(self) -> DataFrame:
        return readings.window_labs(
            self.table("labevents", ["hadm_id", "itemid", "charttime", "valuenum"]), self.cohort, self.study
        )

    @cached_property
    def window_readings(self) -> DataFrame:
        cols = ["stay_id", "feature_name", "charttime", "valuenum"]
        return self.window_vitals.select(cols).unionByName(self.window_labs.select(cols))

    @cached_property
    def plausible_readings(self) -> DataFrame:
        """Window readings within their plausible ranges: the input of every summary."""
        return self.keep(readings.drop_implausible(self.window_readings, self.study))

    @cached_property
    def decoded(self) -> DataFrame:
        return readings.decode_items(
            self.table("chartevents", ["stay_id", "itemid", "charttime", "valuenum"]),
            self.table("labevents", ["hadm_id", "itemid", "charttime", "valuenum"]),
            self.study,
        )

    @cached_property
    def statics(self) -> DataFrame:
        return static.static_attributes(
            self.cohort,
            self.table("patients", ["subject_id", "gender", "anchor_age"]),
            self.table("admissions", ["hadm_id", "admission_type"]),
        )

    @cached_property
    def matrix(self) -> DataFrame:
        """The wide feature matrix with one-hot flags (no labels)."""
        return self.keep(static.feature_matrix(self.cohort, self.plausible_readings, self.statics, self.study))

    @cached_property
    def matrix_raw_categories(self) -> DataFrame:
        return static.feature_matrix(self.cohort, self.plausible_readings, self.statics, self.study, encode=False)

    @cached_property
    def first_times(self) -> DataFrame:
        return outcomes.first_outcome_times(
            self.cohort,
            self.table("admissions", ["hadm_id", "deathtime"]),
            self.table("inputevents", ["stay_id", "itemid", "starttime"]),
            self.table("procedureevents", ["stay_id", "itemid", "starttime"]),
            self.table("d_items", ["itemid", "label"]),
            self.study,
        )

    @cached_property
    def labels(self) -> DataFrame:
        return self.keep(outcomes.horizon_labels(self.cohort, self.first_times, self.study))

    def training_table(self, horizon: int | None = None, target: str = "deteriorated_composite") -> DataFrame:
        h = self.study.primary_horizon if horizon is None else horizon
        return outcomes.training_table(self.matrix, self.labels, h, target)

    @cached_property
    def heart_rate_max(self) -> DataFrame:
        """Maximum plausible window heart rate per cohort stay (absent when unmeasured)."""
        return (
            self.plausible_readings.filter(F.col("feature_name") == "heart_rate")
            .groupBy("stay_id")
            .agg(F.max("valuenum").alias("heart_rate_max"))
        )


def study_data(spark: SparkSession, root: str, study: Study = ICU_PRESET) -> StudyData:
    """The ``StudyData`` that jobs over one folder share, renewed when a source file has changed.

    It hangs on the session object, so it ends with the session or with ``close_studies``.
    """
    ensure_job_settings(spark)
    studies = spark.__dict__.setdefault("_wardsignal_studies", {})
    state = files_state(spark, root)
    held = studies.get((root, study))
    if held is None or held[0] != state:
        if held is not None:
            held[1].close()
        held = studies[(root, study)] = (state, StudyData(spark, root, study))
    return held[1]


def close_studies(spark: SparkSession) -> None:
    """Releases everything that jobs of this session keep for one another."""
    studies = spark.__dict__.pop("_wardsignal_studies", {})
    for _, data in studies.values():
        data.close()
