"""Static attributes, encodings and the wide feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from ..config import ICU_PRESET, ID_COLUMNS, LABEL_COLUMNS, STATISTICS, Study
from .readings import wide_features

ONE_HOT_COLUMNS = ("first_careunit", "admission_type")


def static_attributes(cohort: DataFrame, patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Gender, age, admission type and care unit per cohort stay (inner joins)."""
    p = patients.select("subject_id", "gender", F.col("anchor_age").alias("age"))
    a = admissions.select("hadm_id", "admission_type")
    return (
        cohort.select("stay_id", "subject_id", "hadm_id", "first_careunit")
        .join(p, "subject_id")
        .join(a, "hadm_id")
        .select("stay_id", "subject_id", "first_careunit", "gender", "age", "admission_type")
    )


def binary_flag(col: str, positive: str):
    """1 when ``col`` equals ``positive`` exactly, else 0 (NULL included)."""
    return F.col(col).eqNullSafe(F.lit(positive)).cast("int")


def ratio(num: str, den: str):
    """``num / den``; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(F.col(num), F.when(F.col(den) != 0, F.col(den)))


def category_levels(df: DataFrame, cols=ONE_HOT_COLUMNS) -> dict:
    """Distinct non-NULL levels per categorical column, sorted.

    The level lists are the only thing collected: their size is the number of
    categories (a property of the dictionary, not of the row count).
    """
    exprs = [F.array_sort(F.collect_set(c)).alias(c) for c in cols]
    row = df.agg(*exprs).first()
    return {c: list(row[c] or []) for c in cols}


def one_hot_wide(df: DataFrame, levels: dict) -> list:
    """``<col>_<level>`` 0/1 flag expressions, one per level; NULL gives all zeros."""
    return [
        F.col(c).eqNullSafe(F.lit(v)).cast("int").alias(f"{c}_{v}")
        for c, vals in levels.items()
        for v in vals
    ]


def one_hot_long(df: DataFrame, cols=ONE_HOT_COLUMNS, levels: dict | None = None) -> DataFrame:
    """Long-form one-hot flags: one row per (stay, column) for every level seen in ``df``.

    The level lists (their size is the number of categories) are inlined as a literal
    array, so each stay's rows come from one ``explode``: no join on the handful of
    attribute names, which would gather all rows into as many tasks.  No level is
    dropped and a NULL attribute gives all zeros.
    """
    if levels is None:
        levels = category_levels(df, cols)
    flags = [
        F.struct(F.lit(f"{c}_{v}").alias("column"), F.col(c).eqNullSafe(F.lit(v)).cast("int").alias("flag"))
        for c in cols
        for v in levels.get(c, [])
    ]
    if not flags:
        return df.select("stay_id", F.lit(None).cast("string").alias("column"), F.lit(None).cast("int").alias("flag")).limit(0)
    return df.select("stay_id", F.explode(F.array(*flags)).alias("f")).select("stay_id", "f.column", "f.flag")


def matrix_statistic_columns(study: Study = ICU_PRESET) -> list:
    """Statistic columns in matrix order: the vital block, then the lab block, each
    statistic-major with features alphabetical."""
    return [f"{n}_{s}" for block in (study.vital_names, study.lab_names) for s in STATISTICS for n in block]


def feature_matrix(
    cohort: DataFrame,
    readings: DataFrame,
    statics: DataFrame,
    study: Study = ICU_PRESET,
    levels: dict | None = None,
    encode: bool = True,
) -> DataFrame:
    """One row per cohort stay: wide reading statistics, static attributes,
    the diagnosis placeholder, shock index and one-hot flags.

    The statistics of all features come from one aggregate over the readings (one
    shuffle on ``stay_id``).  Every cohort stay is kept, also one without readings
    (left joins).  Column
    order: ``stay_id``, vital then lab statistics (statistic-major), ``subject_id``,
    gender, age, ``n_diagnoses``, ``shock_index``, then the one-hot flags.  With
    ``encode=False`` the raw categorical strings are kept instead of flags.
    """
    wide = wide_features(readings, study.feature_names)
    stat_cols = matrix_statistic_columns(study)
    st = statics.select("stay_id", "gender", "age", "admission_type")
    base = (
        cohort.select("stay_id", "subject_id", "first_careunit")
        .join(wide, "stay_id", "left")
        .join(st, "stay_id", "left")
    )
    cols = [F.col("stay_id")] + [F.col(c) for c in stat_cols] + [
        F.col("subject_id"),
        binary_flag("gender", "M").alias("gender"),
        F.col("age"),
        F.lit(0).alias("n_diagnoses"),
        ratio("heart_rate_last", "sbp_last").alias("shock_index"),
    ]
    if not encode:
        return base.select(*cols, "first_careunit", "admission_type")
    if levels is None:
        levels = category_levels(base)
    return base.select(*cols, *one_hot_wide(base, levels))


def select_predictors(df: DataFrame, exclude=ID_COLUMNS + LABEL_COLUMNS + ("target",)) -> list:
    """Numeric or boolean columns that are neither ids nor labels, in column order."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, (NumericType, BooleanType)):
            out.append(f.name)
    return out


def predictor_table(df: DataFrame) -> DataFrame:
    """The predictor list as rows ``(position, column, type)``; every type is double."""
    names = select_predictors(df)
    return df.sparkSession.createDataFrame(
        [(i + 1, n, "double") for i, n in enumerate(names)], "position int, column string, type string"
    )
