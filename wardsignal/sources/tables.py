"""Raw source tables with declared schemas.

The jobs never infer types: each table is read with the schema below so that a
renamed or missing column fails at read time instead of producing an empty or
silently re-typed result downstream.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_L, _S, _D, _I, _T = LongType(), StringType(), DoubleType(), IntegerType(), TimestampNTZType()


def _schema(*cols) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, StructType] = {
    "patients": _schema(
        ("subject_id", _L), ("gender", _S), ("anchor_age", _L), ("anchor_year", _L),
        ("anchor_year_group", _S), ("dod", DateType()),
    ),
    "admissions": _schema(
        ("hadm_id", _L), ("subject_id", _L), ("admittime", _T), ("dischtime", _T), ("deathtime", _T),
        ("admission_type", _S), ("admission_location", _S), ("discharge_location", _S),
        ("hospital_expire_flag", _I),
    ),
    "icustays": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("first_careunit", _S),
        ("last_careunit", _S), ("intime", _T), ("outtime", _T),
    ),
    "chartevents": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("caregiver_id", _L), ("charttime", _T),
        ("storetime", _T), ("itemid", _L), ("value", _S), ("valuenum", _D), ("valueuom", _S),
        ("warning", _I),
    ),
    "labevents": _schema(
        ("labevent_id", _L), ("subject_id", _L), ("hadm_id", _L), ("specimen_id", _L), ("itemid", _L),
        ("charttime", _T), ("storetime", _T), ("value", _S), ("valuenum", _D), ("valueuom", _S),
        ("ref_range_lower", _D), ("ref_range_upper", _D), ("flag", _S), ("comments", _S),
    ),
    "inputevents": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("starttime", _T), ("endtime", _T),
        ("storetime", _T), ("itemid", _L), ("amount", _D), ("amountuom", _S), ("rate", _D),
        ("rateuom", _S), ("orderid", _L), ("statusdescription", _S),
    ),
    "procedureevents": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("starttime", _T), ("endtime", _T),
        ("storetime", _T), ("itemid", _L), ("value", _D), ("valueuom", _S), ("location", _S),
        ("statusdescription", _S),
    ),
    "d_items": _schema(
        ("itemid", _L), ("label", _S), ("abbreviation", _S), ("linksto", _S), ("category", _S),
        ("unitname", _S), ("lownormalvalue", _D), ("highnormalvalue", _D),
    ),
    "d_labitems": _schema(("itemid", _L), ("label", _S), ("fluid", _S), ("category", _S)),
}

# The eight tables the extraction and labelling jobs read.
CORE_TABLES = (
    "icustays", "chartevents", "labevents", "patients", "admissions",
    "inputevents", "procedureevents", "d_items",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list | None = None) -> DataFrame:
    """Read one source table with its declared schema.

    ``columns`` narrows the declared schema (the scan then reads only those
    columns).  A missing table or a declared column absent from the files raises.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown source table {name!r}")
    schema = SCHEMAS[name]
    if columns is not None:
        missing = [c for c in columns if c not in schema.fieldNames()]
        if missing:
            raise KeyError(f"{name}: no declared columns {missing}")
        schema = StructType([schema[c] for c in columns])
    path = table_path(root, name)
    _check_columns(spark, path, name, schema)
    return spark.read.schema(schema).parquet(path)


def _check_columns(spark: SparkSession, path: str, name: str, schema: StructType) -> None:
    """Refuse files that lack a declared column (Spark would otherwise read NULLs)."""
    found = spark.read.parquet(path).schema
    have = {f.name: f.dataType for f in found}
    missing = [f.name for f in schema if f.name not in have]
    if missing:
        raise ValueError(f"source table {name!r} lacks required columns {missing}")
    wrong = [f.name for f in schema if have[f.name] != f.dataType]
    if wrong:
        raise TypeError(f"source table {name!r} has unexpected types for {wrong}")


class Sources:
    """Lazy accessor for the source tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str, columns: list | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)


def scan_sources(spark: SparkSession, root: str, names: tuple = CORE_TABLES) -> DataFrame:
    """Row count and NULL-key count of each source table, read with its declared schema.

    One aggregate per table; the per-table rows are unioned so the result is a
    single small DataFrame.  A missing table or column raises before any job runs.
    """
    parts = []
    for name in names:
        df = read_table(spark, root, name)
        key = SCHEMAS[name].fieldNames()[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col(key).isNull()).cast("bigint").alias("n_null_key"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "n_null_key")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def files_state(spark: SparkSession, root: str) -> tuple:
    """Name, last change, size and file count of every table below ``root``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return ()
    state = []
    for entry in fs.listStatus(folder):
        content = fs.getContentSummary(entry.getPath())
        state.append((entry.getPath().getName(), entry.getModificationTime(), content.getLength(), content.getFileCount()))
    return tuple(sorted(state))
