"""Staged tables that carry their window settings, CSV reports and serving tables.

Window settings travel inside the Parquet schema (column metadata written by
Spark), so a staged table cannot be separated from the settings it was built
with, and a reader configured for another observation window refuses it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import checkpoint_root

SETTINGS_KEY = "wardsignal.window"


class WindowMismatch(ValueError):
    """A staged table was built with other window settings than the reader expects."""


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/wardsignal-runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later plans start at the written rows, so they stay short and outlive lost executors.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_so_far(spark: SparkSession, path: str, schema: str) -> list:
    """The rows of a small progress table and its subfolders; none before its first write."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path).collect()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def with_settings(df: DataFrame, settings: dict) -> DataFrame:
    """Attach the window settings to every column's metadata."""
    meta = {SETTINGS_KEY: json.dumps(settings, sort_keys=True)}
    return df.select(*[F.col(f"`{c}`").alias(c, metadata=meta) for c in df.columns])


def write_stage(df: DataFrame, path: str, settings: dict, overwrite: bool = False) -> None:
    """Write ``df`` as Parquet with its window settings.  ``overwrite`` replaces a
    previous stage at ``path`` (the caller owns the folder)."""
    with_settings(df, settings).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def stored_settings(schema: StructType) -> dict | None:
    found = {f.metadata.get(SETTINGS_KEY) for f in schema.fields}
    found.discard(None)
    if len(found) != 1:
        return None
    return json.loads(found.pop())


def read_stage(spark: SparkSession, path: str, observation_hours: int) -> DataFrame:
    """Read a staged table, refusing it when its observation window differs or is missing."""
    df = spark.read.parquet(path)
    settings = stored_settings(df.schema)
    if settings is None:
        raise WindowMismatch(f"{path}: no window settings stored with the data")
    if int(settings.get("observation_window_hours", -1)) != int(observation_hours):
        raise WindowMismatch(
            f"{path}: built with a {settings.get('observation_window_hours')} h observation window, "
            f"reader expects {observation_hours} h"
        )
    return df


def export_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Headed CSV report (one file per task)."""
    df.write.mode("overwrite" if overwrite else "errorifexists").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV report back with its declared schema (empty fields are NULL)."""
    return spark.read.option("header", True).schema(schema).csv(path)


def publish_scored(monitor: DataFrame, raw: DataFrame, imputed: DataFrame, folder: str, overwrite: bool = False) -> dict:
    """Serving tables keyed by ``display_id``: the monitor rows (also as CSV) and the
    raw and imputed feature rows.  Returns the written paths."""
    mode = "overwrite" if overwrite else "errorifexists"
    for name, df in (("monitor", monitor), ("raw_features", raw), ("imputed_features", imputed)):
        if df.select("display_id").groupBy("display_id").count().filter(F.col("count") > 1).limit(1).count():
            raise ValueError(f"{name}: display_id is not unique")
    paths = {
        "monitor": f"{folder}/monitor",
        "monitor_csv": f"{folder}/monitor_csv",
        "raw_features": f"{folder}/raw_features",
        "imputed_features": f"{folder}/imputed_features",
    }
    monitor.write.mode(mode).parquet(paths["monitor"])
    monitor.write.mode(mode).option("header", True).csv(paths["monitor_csv"])
    raw.write.mode(mode).parquet(paths["raw_features"])
    imputed.write.mode(mode).parquet(paths["imputed_features"])
    return paths


def read_published(spark: SparkSession, paths: dict) -> DataFrame:
    """The published serving tables joined back on ``display_id``."""
    mon = spark.read.parquet(paths["monitor"])
    raw = spark.read.parquet(paths["raw_features"])
    imp = spark.read.parquet(paths["imputed_features"])
    return mon.join(raw, "display_id").join(imp, "display_id")
