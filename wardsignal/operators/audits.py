"""Leakage and data-quality audits.

Every audit is a small aggregate over the data it guards, returned lazily with a
``status`` column ('PASS' / 'FAIL' / 'SKIPPED').  Only the verdict tables, a few
rows each, ever reach the driver (when a report combines them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from ..config import ICU_PRESET, ID_COLUMNS, Study
from ..functions.time import hours_between
from .outcomes import EVENT_KINDS

PASS, FAIL, SKIPPED = "PASS", "FAIL", "SKIPPED"
LABEL_NAMES = (
    "death_time", "vasopressor_time", "ventilation_time", "death_event", "vasopressor_event",
    "ventilation_event", "deteriorated_composite", "eligible", "died_in_icu", "prediction_start",
    "prediction_end", "horizon_hours",
)
REQUIRED_LABEL_COLUMNS = ("stay_id", "horizon_hours", "eligible", "deteriorated_composite")


def _status(ok: Column) -> Column:
    return F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL))


def _long(wide: DataFrame, check: str, metrics: list, ok: Column) -> DataFrame:
    """One metric row per metric, all carrying the same status."""
    row = wide.withColumn("status", _status(ok))
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    )
    return row.select(F.lit(check).alias("check"), "status", stacked.alias("m")).select(
        "check", "status", "m.metric", "m.value"
    )


def reading_window(readings: DataFrame, cohort: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """Staged window readings before intime, after the window, or without a cohort stay.

    Wide one-row result: ``n_rows, n_before, n_after, n_unmapped``.  The tolerance
    is ``study.window_tolerance_hours``.
    """
    eps = study.window_tolerance_hours
    stays = cohort.select("stay_id", F.col("intime").alias("_intime"), F.lit(True).alias("_mapped"))
    off = hours_between("_intime", "charttime")
    return readings.select("stay_id", "charttime").join(stays, "stay_id", "left").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(off < -eps).alias("n_before"),
        F.count_if(off > study.observation_hours + eps).alias("n_after"),
        F.count_if(F.col("_mapped").isNull()).alias("n_unmapped"),
    )


def audit_reading_window(readings: DataFrame, cohort: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    w = reading_window(readings, cohort, study)
    ok = (F.col("n_before") == 0) & (F.col("n_after") == 0) & (F.col("n_unmapped") == 0) & (F.col("n_rows") > 0)
    return _long(w, "reading_window", ["n_rows", "n_before", "n_after", "n_unmapped"], ok)


def reading_window_violations(readings: DataFrame, cohort: DataFrame, study: Study = ICU_PRESET, n: int = 10) -> DataFrame:
    """Up to ``n`` offending readings (earliest first) for a failed window audit."""
    eps = study.window_tolerance_hours
    stays = cohort.select("stay_id", F.col("intime").alias("_intime"))
    off = hours_between("_intime", "charttime")
    j = readings.join(stays, "stay_id", "left").withColumn("offset_h", off)
    bad = F.col("_intime").isNull() | (F.col("offset_h") < -eps) | (F.col("offset_h") > study.observation_hours + eps)
    return j.filter(bad).orderBy("stay_id", "charttime").limit(n)


def predictor_column_flags(schema_df: DataFrame, study: Study = ICU_PRESET) -> DataFrame:
    """Per matrix column: outcome-like name, bad type, status.

    ``schema_df`` is the matrix itself; only its schema is inspected, as a small
    table of (column, is_numeric) built from the schema.
    """
    spark = schema_df.sparkSession
    rows = [
        (f.name, isinstance(f.dataType, (NumericType, BooleanType)))
        for f in schema_df.schema.fields
    ]
    cols = spark.createDataFrame(rows, "column string, numeric boolean")
    lower = F.lower(F.col("column"))
    pattern = "|".join(study.forbidden_substrings)
    forbidden = (F.col("column").isin(list(study.forbidden_names)) | lower.rlike(pattern)).cast("int")
    bad_type = ((~F.col("numeric")) & (~F.col("column").isin(list(ID_COLUMNS)))).cast("int")
    return cols.select(
        "column",
        forbidden.alias("forbidden_name"),
        bad_type.alias("bad_type"),
        _status((forbidden == 0) & (bad_type == 0)).alias("status"),
    )


def one_episode(cohort: DataFrame, check: str = "one_episode") -> DataFrame:
    """Rows, distinct subjects and subjects with two or more rows (must be 0)."""
    per = cohort.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n"))
    w = per.agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_subjects"),
        F.count_if(F.col("n") >= 2).alias("n_repeated_subjects"),
    ).fillna(0)
    return _long(w, check, ["n_rows", "n_subjects", "n_repeated_subjects"], F.col("n_repeated_subjects") == 0)


def placeholder(features: DataFrame, col: str = "n_diagnoses") -> DataFrame:
    """PASS when the column is absent or its non-NULL values are exactly {0}."""
    spark = features.sparkSession
    if col not in features.columns:
        w = spark.createDataFrame([(0, None, None)], "n_non_null long, min_value double, max_value double")
        return _long(w, "placeholder", ["n_non_null", "min_value", "max_value"], F.lit(True))
    w = features.agg(
        F.count(col).alias("n_non_null"),
        F.min(col).cast("double").alias("min_value"),
        F.max(col).cast("double").alias("max_value"),
    )
    ok = (F.col("n_non_null") > 0) & (F.col("min_value") == 0) & (F.col("max_value") == 0)
    return _long(w, "placeholder", ["n_non_null", "min_value", "max_value"], F.coalesce(ok, F.lit(False)))


def label_separation(features: DataFrame | None, labels: DataFrame | None, horizon: int) -> DataFrame | None:
    """Label columns kept out of the matrix; eligible labels exist and overlap the matrix.

    Returns ``None`` (skipped) when there is no label table.
    """
    if labels is None or features is None:
        return None
    missing = [c for c in REQUIRED_LABEL_COLUMNS if c not in labels.columns]
    if missing:
        raise ValueError(f"label table lacks {missing}")
    n_label_cols = len([c for c in features.columns if c in LABEL_NAMES])
    elig = labels.filter((F.col("horizon_hours") == horizon) & (F.col("eligible") == 1)).select(
        "stay_id", "deteriorated_composite"
    )
    keys = features.select("stay_id").distinct().withColumn("_in", F.lit(1))
    j = elig.join(keys, "stay_id", "left")
    w = j.agg(
        F.count(F.lit(1)).alias("n_eligible"),
        F.count_if(F.col("_in").isNotNull()).alias("n_overlap"),
        F.avg("deteriorated_composite").alias("prevalence_eligible"),
        F.avg(F.when(F.col("_in").isNotNull(), F.col("deteriorated_composite"))).alias("prevalence_overlap"),
    ).withColumn("n_label_cols_in_matrix", F.lit(n_label_cols).cast("long"))
    ok = (F.col("n_label_cols_in_matrix") == 0) & (F.col("n_eligible") > 0) & (F.col("n_overlap") > 0)
    return _long(
        w, "label_separation",
        ["n_label_cols_in_matrix", "n_eligible", "n_overlap", "prevalence_eligible", "prevalence_overlap"], ok,
    )


def label_window(labels: DataFrame | None, horizons=(24, 36, 48)) -> DataFrame:
    """Per (event column, horizon): present times and times outside the prediction window."""
    cols = [f"{k}_time" for k in EVENT_KINDS]
    if labels is None:
        spark = SparkSession.getActiveSession()
        rows = [(c, int(h), None, None, SKIPPED) for c in cols for h in horizons]
        return spark.createDataFrame(
            rows, "event_column string, horizon_hours int, n_present long, n_outside long, status string"
        )
    stacked = labels.select(
        "horizon_hours", "prediction_start", "prediction_end",
        F.explode(F.array(*[F.struct(F.lit(c).alias("event_column"), F.col(c).alias("t")) for c in cols])).alias("e"),
    ).select("horizon_hours", "prediction_start", "prediction_end", "e.event_column", "e.t")
    t = F.col("t")
    agg = stacked.groupBy("event_column", "horizon_hours").agg(
        F.count(t).alias("n_present"),
        F.count_if(t.isNotNull() & ((t <= F.col("prediction_start")) | (t > F.col("prediction_end")))).alias("n_outside"),
    )
    return agg.select(
        "event_column", F.col("horizon_hours").cast("int"), "n_present", "n_outside",
        _status(F.col("n_outside") == 0).alias("status"),
    )


def composite_mismatch(labels: DataFrame) -> Column:
    any_time = F.coalesce(*[F.col(f"{k}_time") for k in EVENT_KINDS]).isNotNull().cast("int")
    return F.col("deteriorated_composite") != any_time


def audit_composite(labels: DataFrame) -> DataFrame:
    """Per horizon, on eligible rows: composite equals 'any event time present'."""
    elig = labels.filter(F.col("eligible") == 1)
    agg = elig.groupBy("horizon_hours").agg(
        F.count(F.lit(1)).alias("n_eligible"),
        F.count_if(composite_mismatch(labels)).alias("n_mismatch"),
    )
    return agg.select(
        F.col("horizon_hours").cast("int"), "n_eligible", "n_mismatch", _status(F.col("n_mismatch") == 0).alias("status")
    )


def many_to_one(left: DataFrame, right: DataFrame, key: str, right_extra: list | None = None) -> DataFrame:
    """Keys of ``right`` that are not unique and rows of ``left`` with no match in
    ``right``; one row.  With ``right_extra`` the right side is first de-duplicated on
    ``key`` + extras (a key is then a duplicate when it comes with several extras)."""
    side = right.select(key, *(right_extra or []))
    if right_extra:
        side = side.distinct()
    dup = side.groupBy(key).count().agg(F.count_if(F.col("count") > 1).alias("n_dup_keys"))
    orphans = left.select(key).join(right.select(key).distinct(), key, "left_anti").agg(
        F.count(F.lit(1)).alias("n_orphans")
    )
    return one_row(dup, orphans)


def one_row(*parts: DataFrame) -> DataFrame:
    """Side-by-side combination of one-row numeric aggregates (a union folded by name,
    so no join between them)."""
    names = [c for p in parts for c in p.columns]
    stacked = None
    for p in parts:
        rows = p.select(*[F.col(c).cast("double").alias(c) for c in p.columns])
        for c in names:
            if c not in rows.columns:
                rows = rows.withColumn(c, F.lit(None).cast("double"))
        stacked = rows.select(names) if stacked is None else stacked.unionByName(rows.select(names))
    return stacked.agg(*[F.max(c).cast("long").alias(c) for c in names])


def one_to_one(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys seen other than exactly once on either side; one row."""
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("nl"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("nr"))
    j = lc.join(rc, key, "full")
    bad = F.coalesce(F.col("nl"), F.lit(0)).__ne__(1) | F.coalesce(F.col("nr"), F.lit(0)).__ne__(1)
    return j.agg(F.count_if(bad).alias("n_dup_keys")).withColumn("n_orphans", F.lit(0).cast("long"))


def split_overlap(split: DataFrame, n: int = 10) -> DataFrame:
    """Subjects with rows in both the train and the test part; the lowest ``n`` ids as a sample."""
    per = split.groupBy("subject_id").agg(F.countDistinct("split").alias("parts"))
    both = per.filter(F.col("parts") > 1).select("subject_id")
    # The sample is a top-n (each task keeps at most n ids), so it stays bounded.
    lowest = both.orderBy("subject_id").limit(n)
    count = both.agg(F.count(F.lit(1)).alias("n"), F.lit(None).cast("array<bigint>").alias("ids"))
    ids = lowest.agg(F.lit(None).cast("long").alias("n"), F.array_sort(F.collect_list("subject_id")).alias("ids"))
    folded = count.unionByName(ids).agg(F.max("n").alias("n_overlap_subjects"), F.max("ids").alias("sample"))
    return folded.select(
        "n_overlap_subjects",
        _status(F.col("n_overlap_subjects") == 0).alias("status"),
        F.coalesce(F.col("sample"), F.array().cast("array<bigint>")).alias("sample"),
    )
